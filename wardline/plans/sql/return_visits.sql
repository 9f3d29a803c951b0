-- uses: cohort_visits, pool_visits
-- Each cohort visit with each pool visit in its readmission window.
SELECT
    v.patient_id, v.encounter_id, v.began, v.age,
    r.encounter_id AS return_id, r.began AS return_at, r.age AS return_age
FROM cohort_visits v JOIN pool_visits r ON r.patient_id = v.patient_id
WHERE date_diff('second', v.ended, r.began) BETWEEN 1 AND 90 * 86400
