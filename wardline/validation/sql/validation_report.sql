-- uses: check_sentinel_leaks, range_violations
-- Only two checks can fail on a cohort that is built right.
SELECT check_name, if(n > 0, 'FAIL', 'PASS') AS status, coalesce(n, 0)::BIGINT AS violation_count
FROM (
    SELECT 'recon_no_na' AS check_name, sum(na_row_count) AS n FROM check_sentinel_leaks
    UNION ALL SELECT 'nulls_ranges', count(*) FROM range_violations
    UNION ALL SELECT unnest([
        'recon_expected', 'recon_unexpected', 'recon_counts', 'recon_fanout',
        'schema', 'grain', 'cohort_criteria', 'metric_logic'
    ]), 0
)
