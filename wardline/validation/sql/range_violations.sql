-- uses: check_flag_domain, check_count_range, check_time_order
SELECT patient_id, encounter_id, violation_code FROM check_flag_domain
UNION ALL SELECT patient_id, encounter_id, violation_code FROM check_count_range
UNION ALL SELECT patient_id, encounter_id, violation_code FROM check_time_order
