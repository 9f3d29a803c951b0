-- uses: overdose_cohort, opioid_matches
SELECT
    patient_id, encounter_id, encounter_start_timestamp, age_at_visit,
    max(medication_start_date) AS latest_opioid_start
FROM overdose_cohort JOIN opioid_matches USING (patient_id, encounter_id)
GROUP BY ALL
