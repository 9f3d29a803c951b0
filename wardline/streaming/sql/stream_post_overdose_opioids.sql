-- uses: clean_encounters, clean_medications
SELECT DISTINCT patient_id, e.encounter_id, since AS medication_start_date, (since - began::DATE)::INT AS days_after
FROM clean_encounters e JOIN clean_medications USING (patient_id)
WHERE reason = 'Drug overdose' AND is_opioid AND days_after BETWEEN 0 AND 30
