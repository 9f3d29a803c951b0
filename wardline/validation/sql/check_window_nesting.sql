-- uses: overdose_cohort
SELECT
    patient_id, encounter_id, readmission_30_day_ind, readmission_90_day_ind,
    'read30_no90' AS violation_code
FROM overdose_cohort
WHERE readmission_30_day_ind > readmission_90_day_ind
