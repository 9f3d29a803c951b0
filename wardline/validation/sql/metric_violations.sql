-- uses: check_death_flag, check_opioid_flag, check_window_nesting, check_readmission_nullity
SELECT patient_id, encounter_id, violation_code FROM check_death_flag
UNION ALL SELECT patient_id, encounter_id, violation_code FROM check_opioid_flag
UNION ALL SELECT patient_id, encounter_id, violation_code FROM check_window_nesting
UNION ALL SELECT patient_id, encounter_id, violation_code FROM check_readmission_nullity
