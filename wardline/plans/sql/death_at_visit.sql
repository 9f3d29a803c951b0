-- uses: overdose_cohort, clean_patients
SELECT patient_id, encounter_id, encounter_start_timestamp, encounter_stop_timestamp, deathdate, death_at_visit_ind
FROM overdose_cohort JOIN clean_patients USING (patient_id)
