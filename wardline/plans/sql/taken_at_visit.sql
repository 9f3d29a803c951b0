-- uses: cohort_visits, clean_medications
SELECT v.patient_id, v.encounter_id, v.began, m.* EXCLUDE (patient_id, encounter_id)
FROM cohort_visits v JOIN clean_medications m ON m.patient_id = v.patient_id
WHERE v.began::DATE BETWEEN m.since + 1 AND coalesce(m.until, DATE 'infinity')
