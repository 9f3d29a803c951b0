-- uses: clean_encounters, qualifying_encounters, age_at_visit
WITH remaining AS (
    SELECT 1 AS step_no, patient_id, encounter_id FROM clean_encounters
    UNION ALL SELECT 2, patient_id, encounter_id FROM clean_encounters WHERE reason = 'Drug overdose'
    UNION ALL SELECT 3, patient_id, encounter_id FROM qualifying_encounters
    UNION ALL SELECT 4, patient_id, encounter_id FROM age_at_visit
    UNION ALL SELECT 5, patient_id, encounter_id FROM age_at_visit WHERE birthdate IS NOT NULL
    UNION ALL SELECT 6, patient_id, encounter_id FROM age_at_visit WHERE in_pool
    UNION ALL SELECT 7, patient_id, encounter_id FROM age_at_visit WHERE in_cohort
), steps (step_no, criterion) AS (
    VALUES (1, 'all'), (2, 'reason'), (3, 'start'), (4, 'registered'), (5, 'birthdate'), (6, 'adult'), (7, 'age_band')
)
SELECT
    step_no, criterion, count(encounter_id) AS encounters, count(DISTINCT patient_id) AS patients,
    coalesce(lag(encounters) OVER (ORDER BY step_no) - encounters, 0) AS dropped
FROM steps LEFT JOIN remaining USING (step_no)
GROUP BY step_no, criterion
