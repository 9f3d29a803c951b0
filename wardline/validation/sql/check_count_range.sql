-- uses: overdose_cohort
SELECT
    patient_id, encounter_id, count_current_meds,
    'count_neg_or_null' AS violation_code
FROM overdose_cohort
WHERE (count_current_meds >= 0) IS NOT TRUE
