-- uses: result_by_release
WITH compared AS (
    SELECT
        patient_id, encounter_id, name, count(*) AS releases, min(release) AS only_in,
        count(DISTINCT coalesce(text, '')) > 1 AS differs
    FROM (SELECT COLUMNS(*)::VARCHAR FROM result_by_release)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (release, patient_id, encounter_id))))
    GROUP BY ALL
)
SELECT
    patient_id, encounter_id,
    CASE WHEN releases = 2 THEN 'changed' WHEN only_in = 'updated' THEN 'added' ELSE 'removed' END AS change_type,
    string_agg(name, ',' ORDER BY name) FILTER (differs) AS changed_columns
FROM compared
WHERE differs OR releases = 1
GROUP BY ALL
