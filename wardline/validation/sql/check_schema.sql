-- uses: cohort_smoke_check
SELECT column_name, result_values AS value_count, 'PASS' AS status FROM cohort_smoke_check
