-- uses: overdose_cohort
SELECT patient_id, encounter_id, current_opioid_ind FROM overdose_cohort WHERE current_opioid_ind = 1
