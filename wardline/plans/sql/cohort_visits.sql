-- uses: cohort_by_release
SELECT *, CASE WHEN age < 26 THEN '18-25' ELSE '26-35' END AS age_band
FROM cohort_by_release
WHERE release = 'published'
