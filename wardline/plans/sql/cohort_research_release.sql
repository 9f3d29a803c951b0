-- uses: cohort_visits
WITH as_recorded AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY period_start, age_band, gender, state_name) >= 5 AS with_state
    FROM (SELECT *, (year(began) // 5 * 5)::INT AS period_start FROM cohort_visits)
), without_state AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY with_state, period_start, age_band, gender) >= 5 AS with_gender
    FROM as_recorded
)
SELECT
    sha256(encounter_id || '|demo-secret') AS visit_token, sha256(patient_id || '|demo-secret') AS patient_token,
    period_start, age_band, if(with_gender, gender, '*') AS gender, if(with_state, state_name, '*') AS state_name,
    died AS death_at_visit_ind, meds AS count_current_meds, opioid AS current_opioid_ind,
    back_90 AS readmission_90_day_ind, back_30 AS readmission_30_day_ind
FROM without_state
QUALIFY count(DISTINCT patient_id) OVER (PARTITION BY with_gender, period_start, age_band) >= 5
