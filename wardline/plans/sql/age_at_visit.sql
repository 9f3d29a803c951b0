-- uses: overdoses_by_release
SELECT
    patient_id, encounter_id, began AS encounter_start_timestamp, ended AS encounter_stop_timestamp,
    age AS age_at_visit, birthdate, deathdate,
    (age >= 18) IS TRUE AS in_pool, (age BETWEEN 18 AND 35) IS TRUE AS in_cohort
FROM overdoses_by_release
WHERE release = 'published'
