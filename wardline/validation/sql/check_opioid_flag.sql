-- uses: recon_medication_features, overdose_cohort
SELECT patient_id, encounter_id, current_opioid_ind, encounter_start_timestamp, 'opioid_false_pos' AS violation_code
FROM recon_medication_features JOIN overdose_cohort USING (patient_id, encounter_id)
WHERE published_opioid_ind > expected_opioid_ind
