-- uses: cohort_visits, return_visits
SELECT
    patient_id, encounter_id, count(return_id) AS candidate_count,
    first(return_id ORDER BY return_at, return_id) AS first_candidate_id, min(return_at) AS first_candidate_timestamp,
    last(return_id ORDER BY return_at, return_id) AS last_candidate_id, max(return_at) AS last_candidate_timestamp
FROM cohort_visits LEFT JOIN return_visits USING (patient_id, encounter_id)
GROUP BY ALL
