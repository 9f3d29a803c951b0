-- uses: cohort_visits, overdoses_by_release
SELECT
    v.patient_id, v.encounter_id, v.came_back AS published_timestamp, min(r.began) AS expected_timestamp,
    (expected_timestamp IS NOT NULL)::INT AS expected_90_day_ind,
    coalesce(expected_timestamp <= v.began + INTERVAL 30 DAY, false)::INT AS expected_30_day_ind
FROM cohort_visits v
LEFT JOIN (FROM overdoses_by_release WHERE release = 'updated' AND age >= 18) r
    ON r.patient_id = v.patient_id AND date_diff('second', v.ended, r.began) BETWEEN 1 AND 90 * 86400
GROUP BY v.patient_id, v.encounter_id, v.came_back, v.began
HAVING v.came_back IS DISTINCT FROM expected_timestamp
