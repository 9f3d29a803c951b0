-- uses: taken_at_visit
SELECT
    patient_id, encounter_id, concept, count(DISTINCT since::VARCHAR || code) AS medication_count,
    min(since) AS earliest_start_date
FROM taken_at_visit JOIN concept_keywords ON contains(lower(description), lower(keyword))
GROUP BY ALL
