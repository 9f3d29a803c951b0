-- uses: cohort_visits, updated_medications
SELECT
    v.patient_id, v.encounter_id,
    v.meds AS published_count, count(DISTINCT m.since::VARCHAR || m.code) AS expected_count,
    v.opioid AS published_opioid_ind, coalesce(max(m.is_opioid::INT), 0) AS expected_opioid_ind
FROM cohort_visits v
LEFT JOIN updated_medications m
    ON m.patient_id = v.patient_id AND v.began::DATE BETWEEN m.since + 1 AND coalesce(m.until, DATE 'infinity')
GROUP BY ALL
HAVING v.meds <> expected_count OR v.opioid <> expected_opioid_ind
