-- uses: overdose_cohort, taken_at_visit
SELECT patient_id, encounter_id, count_current_meds FROM overdose_cohort SEMI JOIN taken_at_visit USING (encounter_id)
