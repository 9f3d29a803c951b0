-- uses: age_at_visit
SELECT
    patient_id, encounter_id, age_at_visit, date_diff('year', birthdate, encounter_start_timestamp) AS year_diff_age,
    CASE year_diff_age WHEN 18 THEN 'wrongly_included' WHEN 36 THEN 'wrongly_excluded' ELSE 'none' END AS effect
FROM age_at_visit
WHERE year_diff_age <> age_at_visit
