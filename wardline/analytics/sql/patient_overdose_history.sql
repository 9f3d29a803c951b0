-- uses: cohort_visits
SELECT
    patient_id, count(*) AS visits, min(began) AS first_start, max(began) AS last_start,
    max((
        SELECT count(*) FROM cohort_visits o
        WHERE o.patient_id = v.patient_id AND o.began >= v.began AND o.began < v.began + INTERVAL 365 DAY
    )) AS peak_visits_365,
    deathdate - first_start::DATE AS days_to_death,
    coalesce(days_to_death BETWEEN 0 AND 365, false)::INT AS died_within_365_ind
FROM cohort_visits v
GROUP BY patient_id, deathdate
