-- uses: aged_by_release, clean_medications
WITH pools AS (
    SELECT * FROM aged_by_release JOIN study_specs USING (reason)
    WHERE release = 'published' AND began::DATE >= earliest_start AND age >= min_age
), taken AS (
    SELECT v.study_id, v.encounter_id, count(DISTINCT m.since::VARCHAR || m.code) AS meds, count(k.keyword) AS hits
    FROM pools v
    JOIN clean_medications m ON m.patient_id = v.patient_id
    LEFT JOIN concept_keywords k ON k.concept = v.concept AND contains(lower(m.description), lower(k.keyword))
    WHERE v.began::DATE BETWEEN m.since + 1 AND coalesce(m.until, DATE 'infinity')
    GROUP BY ALL
), back AS (
    SELECT v.study_id, v.encounter_id, min(r.began) AS came_back
    FROM pools v JOIN pools r USING (study_id, patient_id)
    WHERE date_diff('second', v.ended, r.began) BETWEEN 1 AND v.long_days::BIGINT * 86400
        AND NOT (v.exclude_self AND r.encounter_id = v.encounter_id)
    GROUP BY ALL
)
SELECT
    study_id, patient_id, encounter_id, began AS encounter_start_timestamp, age AS age_at_visit,
    coalesce(began::DATE <= deathdate AND deathdate <= ended::DATE, false)::INT AS death_at_visit_ind,
    coalesce(meds, 0) AS count_current_meds, coalesce(hits > 0, false)::INT AS exposure_ind,
    (came_back IS NOT NULL)::INT AS readmission_long_ind,
    coalesce(came_back <= if(short_anchor = 'stop', ended, began) + to_days(short_days), false)::INT
        AS readmission_short_ind,
    came_back AS first_readmission_timestamp
FROM pools LEFT JOIN taken USING (study_id, encounter_id) LEFT JOIN back USING (study_id, encounter_id)
WHERE age <= max_age
