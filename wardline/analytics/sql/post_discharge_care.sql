-- uses: cohort_visits, clean_encounters, clean_medications
WITH prescribed AS (
    SELECT v.encounter_id, concept
    FROM cohort_visits v JOIN clean_medications m USING (patient_id)
    JOIN concept_keywords ON contains(lower(m.description), lower(keyword))
    WHERE m.since - v.ended::DATE BETWEEN 0 AND 30
)
SELECT
    patient_id, encounter_id,
    (
        SELECT min(e.began) FROM clean_encounters e
        WHERE e.patient_id = v.patient_id AND e.encounterclass IN ('ambulatory', 'outpatient', 'wellness')
            AND e.began > v.ended AND e.began <= v.ended + INTERVAL 30 DAY
    ) AS first_followup_timestamp,
    (encounter_id IN (SELECT encounter_id FROM prescribed WHERE concept = 'recovery_aid'))::INT AS recovery_aid_ind,
    (encounter_id IN (SELECT encounter_id FROM prescribed WHERE concept = 'opioid'))::INT AS new_opioid_ind
FROM cohort_visits v
WHERE ended >= began
