-- uses: overdoses_by_release, clean_medications, updated_medications
WITH prescriptions AS (
    SELECT 'published' AS release, * FROM clean_medications
    UNION ALL BY NAME SELECT 'updated' AS release, * FROM updated_medications
)
SELECT
    v.*, taken.*, back.came_back,
    coalesce(v.began::DATE <= v.deathdate AND v.deathdate <= v.ended::DATE, false)::INT AS died,
    (back.came_back IS NOT NULL)::INT AS back_90,
    coalesce(back.came_back - v.began <= INTERVAL 720 HOUR, false)::INT AS back_30
FROM overdoses_by_release v,
LATERAL (
    SELECT count(DISTINCT m.since::VARCHAR || m.code) AS meds, coalesce(max(m.is_opioid::INT), 0) AS opioid
    FROM prescriptions m
    WHERE m.release = v.release AND m.patient_id = v.patient_id
        AND v.began::DATE BETWEEN m.since + 1 AND coalesce(m.until, DATE 'infinity')
) taken,
LATERAL (
    SELECT min(later.began) AS came_back
    FROM overdoses_by_release later
    WHERE later.release = v.release AND later.patient_id = v.patient_id AND later.age >= 18
        AND date_diff('second', v.ended, later.began) BETWEEN 1 AND 90 * 86400
) back
WHERE v.age BETWEEN 18 AND 35
