-- uses: cohort_visits
SELECT
    y AS visit_year, b AS age_band, g AS gender, o AS opioid,
    count(*) AS visits, count(DISTINCT patient_id) AS patients,
    sum(died)::BIGINT AS deaths, sum(back_90)::BIGINT AS readmit_90, sum(back_30)::BIGINT AS readmit_30,
    avg(back_90) AS readmit_90_rate, avg(meds) AS mean_current_meds
FROM cohort_visits v,
    unnest([year(began)::VARCHAR, 'ALL']) years (y), unnest([v.age_band, 'ALL']) bands (b),
    unnest([v.gender, 'ALL']) genders (g), unnest([v.opioid::VARCHAR, 'ALL']) exposures (o)
GROUP BY ALL
