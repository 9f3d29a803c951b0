-- uses: return_visits
SELECT
    patient_id, encounter_id AS first_encounter_id, began AS first_encounter_timestamp,
    return_id AS first_readmission_id, return_at AS first_readmission_timestamp,
    age AS first_encounter_age, return_age AS first_readmission_age,
    max(return_age) OVER visit AS last_readmission_age, count(*) OVER visit AS candidate_count
FROM return_visits
WINDOW visit AS (PARTITION BY encounter_id)
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY return_at, return_id) = 1
