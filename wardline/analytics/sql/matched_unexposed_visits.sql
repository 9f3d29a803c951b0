-- uses: first_visits
WITH queued AS (
    SELECT
        encounter_id, opioid, back_90, gender, age_band, (year(began) // 5 * 5)::INT AS period_start,
        row_number() OVER (PARTITION BY gender, age_band, period_start, opioid ORDER BY began, encounter_id) AS turn
    FROM first_visits
)
SELECT
    e.encounter_id AS exposed_encounter_id, u.encounter_id AS control_encounter_id, gender, age_band, period_start,
    e.back_90 AS exposed_readmit_90, u.back_90 AS control_readmit_90
FROM queued e JOIN queued u USING (gender, age_band, period_start, turn)
WHERE e.opioid = 1 AND u.opioid = 0
