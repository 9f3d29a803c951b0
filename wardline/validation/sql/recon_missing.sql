-- uses: recon_expected_keys, cohort_visits
SELECT *, 'Missing from final overdose_cohort' AS failure_reason
FROM (SELECT * FROM recon_expected_keys EXCEPT SELECT patient_id, encounter_id FROM cohort_visits)
