-- uses: overdose_cohort
SELECT patient_id, encounter_id, COLUMNS('readmission') FROM overdose_cohort
