-- uses: cohort_visits
SELECT
    provider AS provider_id, count(*) AS visits, sum(back_90)::BIGINT AS observed_readmissions,
    sum(rate) AS expected_readmissions, observed_readmissions / nullif(expected_readmissions, 0) AS oe_ratio
FROM (SELECT *, avg(back_90) OVER (PARTITION BY age_band, opioid) AS rate FROM cohort_visits)
WHERE provider IS NOT NULL
GROUP BY provider
