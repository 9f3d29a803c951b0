-- uses: overdose_cohort
SELECT patient_id, encounter_id, COLUMNS('_timestamp$'), readmission_30_day_ind FROM overdose_cohort
