-- uses: cohort_visits, return_visits, clean_medications
WITH by_others AS (
    SELECT encounter_id, min(return_at) AS other_at FROM return_visits WHERE return_id <> encounter_id GROUP BY ALL
), by_clock AS (
    SELECT v.encounter_id, count(DISTINCT m.since::VARCHAR || m.code) AS n, max(m.is_opioid::INT) AS any_opioid
    FROM cohort_visits v JOIN clean_medications m USING (patient_id)
    WHERE m.since::TIMESTAMP < v.began AND coalesce(m.until::TIMESTAMP >= v.began, true)
    GROUP BY ALL
), variants AS (
    SELECT 'default' AS rule_variant, encounter_id, meds, opioid, came_back, began AS anchor FROM cohort_visits
    UNION ALL SELECT 'short_window_from_stop', encounter_id, meds, opioid, came_back, ended FROM cohort_visits
    UNION ALL SELECT 'exclude_self', encounter_id, meds, opioid, other_at, began
    FROM cohort_visits LEFT JOIN by_others USING (encounter_id)
    UNION ALL SELECT 'medications_by_timestamp', encounter_id, coalesce(n, 0), coalesce(any_opioid, 0), came_back, began
    FROM cohort_visits LEFT JOIN by_clock USING (encounter_id)
), flagged AS (
    SELECT *, coalesce(came_back <= anchor + INTERVAL 30 DAY, false)::INT AS back_30 FROM variants
)
SELECT
    rule_variant, count(encounter_id) AS visits, coalesce(sum(v.meds), 0)::BIGINT AS total_meds,
    count(*) FILTER (v.opioid = 1) AS opioid_visits, count(v.came_back) AS readmit_90,
    count(*) FILTER (v.back_30 = 1) AS readmit_30,
    count(*) FILTER (
        v.meds <> d.meds OR v.opioid <> d.opioid OR v.back_30 <> d.back_30 OR v.came_back IS DISTINCT FROM d.came_back
    ) AS changed_visits
FROM (SELECT unnest(['default', 'short_window_from_stop', 'exclude_self', 'medications_by_timestamp']) AS rule_variant)
LEFT JOIN flagged v USING (rule_variant)
LEFT JOIN cohort_visits d USING (encounter_id)
GROUP BY rule_variant
