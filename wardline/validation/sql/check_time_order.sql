-- uses: overdose_cohort
SELECT
    patient_id, encounter_id, encounter_start_timestamp, first_readmission_timestamp,
    'read_date_before' AS violation_code
FROM overdose_cohort
WHERE first_readmission_timestamp < encounter_start_timestamp
