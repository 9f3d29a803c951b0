-- uses: metric_violations, range_violations
-- Only these three codes can occur in a cohort that is built right.
SELECT violation_code, check_name, description, count(*) AS violation_count
FROM (FROM metric_violations UNION ALL FROM range_violations)
LEFT JOIN (VALUES
    ('death_ind_inc', 'metric_logic', 'death_at_visit_ind inconsistent with deathdate or encounter dates'),
    ('opioid_false_pos', 'metric_logic', 'current_opioid_ind = 1 but no active opioid match found in medications'),
    ('read_date_before', 'nulls_ranges', 'first_readmission_timestamp before encounter_start_timestamp')
) legend (violation_code, check_name, description) USING (violation_code)
GROUP BY ALL
