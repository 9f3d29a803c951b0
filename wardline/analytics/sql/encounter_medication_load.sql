-- uses: clean_encounters, clean_medications
SELECT
    e.patient_id, e.encounter_id, count(DISTINCT m.since::VARCHAR || m.code) AS count_current_meds,
    coalesce(max(m.is_opioid::INT), 0) AS current_opioid_ind
FROM clean_encounters e
LEFT JOIN clean_medications m
    ON m.patient_id = e.patient_id AND e.began::DATE BETWEEN m.since + 1 AND coalesce(m.until, DATE 'infinity')
WHERE e.patient_id IS NOT NULL AND e.began IS NOT NULL
GROUP BY ALL
