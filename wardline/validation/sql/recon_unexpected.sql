-- uses: recon_expected_keys, cohort_visits
SELECT *, 'Unexpected row in overdose_cohort' AS failure_reason
FROM (SELECT patient_id, encounter_id FROM cohort_visits EXCEPT SELECT * FROM recon_expected_keys)
