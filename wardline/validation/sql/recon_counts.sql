-- uses: cohort_by_release
SELECT
    count(*) FILTER (release = 'updated') AS expected, count(*) FILTER (release = 'published') AS actual,
    actual - expected AS difference,
    ['Missing rows in overdose_cohort', 'Counts match', 'Extra rows in overdose_cohort'][sign(difference) + 2]
        AS failure_type
FROM cohort_by_release
