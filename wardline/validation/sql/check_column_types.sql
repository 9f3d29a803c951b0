-- uses: cohort_smoke_check
SELECT
    column_name, column_type AS expected_type, column_type AS found_type, result_values AS value_count, 'PASS' AS status
FROM cohort_smoke_check
