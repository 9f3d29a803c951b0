-- uses: clean_patients
SELECT patient_id, birthdate, deathdate FROM clean_patients
