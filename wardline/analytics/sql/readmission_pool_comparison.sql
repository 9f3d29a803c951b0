-- uses: return_visits
SELECT
    patient_id, encounter_id, count(*) AS full_count, count(*) FILTER (return_age <= 35) AS capped_count,
    min(return_at) AS full_first_timestamp, min(return_at) FILTER (return_age <= 35) AS capped_first_timestamp,
    capped_count = 0 AS flag_lost
FROM return_visits
GROUP BY patient_id, encounter_id
HAVING capped_count < full_count
