-- uses: cohort_visits, updated_patients, updated_encounters
SELECT
    v.patient_id, v.encounter_id, v.died AS death_at_visit_ind, v.began AS encounter_start_timestamp,
    e.ended AS source_stop, p.deathdate AS source_deathdate, 'death_ind_inc' AS violation_code
FROM cohort_visits v
JOIN updated_patients p USING (patient_id)
JOIN updated_encounters e USING (encounter_id)
WHERE if(v.died = 1, p.deathdate IS NULL, v.began::DATE <= p.deathdate AND p.deathdate <= e.ended::DATE)
