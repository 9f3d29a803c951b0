-- uses: pool_visits
WITH RECURSIVE links AS (
    SELECT v.encounter_id AS here, r.encounter_id AS there, r.began AS there_at
    FROM pool_visits v JOIN pool_visits r USING (patient_id)
    WHERE v.ended >= v.began AND date_diff('second', v.ended, r.began) BETWEEN 1 AND 90 * 86400
    QUALIFY row_number() OVER (PARTITION BY here ORDER BY there_at, there) = 1
), walked AS (
    SELECT patient_id, encounter_id, 0::BIGINT AS hops, encounter_id AS last_encounter_id, began AS last_start
    FROM pool_visits WHERE age <= 35
    UNION ALL
    SELECT patient_id, encounter_id, hops + 1, there, there_at FROM walked JOIN links ON here = last_encounter_id
)
SELECT * FROM walked WHERE last_encounter_id NOT IN (SELECT here FROM links)
