-- uses: pool_visits
SELECT
    patient_id, encounter_id, began AS encounter_start_timestamp, ended AS encounter_stop_timestamp,
    age AS age_at_visit, birthdate, deathdate, description AS encounter_description
FROM pool_visits
