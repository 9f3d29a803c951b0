-- uses: overdoses_by_release
SELECT patient_id, encounter_id FROM overdoses_by_release WHERE release = 'updated' AND age BETWEEN 18 AND 35
