-- uses: cohort_visits, updated_encounters, updated_patients
SELECT v.patient_id, v.encounter_id, unnest(list_filter([
    if(e.reason <> 'Drug overdose', 'Wrong encounter reason', NULL),
    if(e.began < TIMESTAMP '1999-07-16', 'Start date too early', NULL),
    if(
        year(e.began) - year(p.birthdate) - (strftime(e.began, '%m%d') < strftime(p.birthdate, '%m%d'))::INT
            NOT BETWEEN 18 AND 35,
        'Age outside 18-35 range', NULL
    )
], lambda found: found IS NOT NULL)) AS violation_type
FROM cohort_visits v
LEFT JOIN updated_encounters e ON e.encounter_id = v.encounter_id
LEFT JOIN updated_patients p ON p.patient_id = v.patient_id
