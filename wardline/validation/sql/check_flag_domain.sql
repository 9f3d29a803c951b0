-- uses: overdose_cohort
SELECT
    patient_id, encounter_id, death_at_visit_ind, current_opioid_ind, readmission_90_day_ind, readmission_30_day_ind,
    'ind_not_01' AS violation_code
FROM overdose_cohort
WHERE NOT list_has_all([0, 1], [death_at_visit_ind, current_opioid_ind, readmission_90_day_ind, readmission_30_day_ind])
