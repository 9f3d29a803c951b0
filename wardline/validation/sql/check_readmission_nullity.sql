-- uses: overdose_cohort
SELECT
    patient_id, encounter_id, readmission_90_day_ind, first_readmission_timestamp,
    'read_date_null' AS violation_code
FROM overdose_cohort
WHERE (readmission_90_day_ind = 1) = (first_readmission_timestamp IS NULL)
