-- uses: cohort_visits
SELECT
    year(began)::INT AS visit_year, count(*) AS visits, count(DISTINCT patient_id) AS patients,
    sum(died)::BIGINT AS deaths, sum(meds)::BIGINT AS total_meds, sum(opioid)::BIGINT AS opioid_visits,
    sum(back_90)::BIGINT AS readmit_90, sum(back_30)::BIGINT AS readmit_30
FROM cohort_visits
GROUP BY ALL
