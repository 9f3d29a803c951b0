-- uses: cohort_visits
SELECT * FROM cohort_visits QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY began, encounter_id) = 1
