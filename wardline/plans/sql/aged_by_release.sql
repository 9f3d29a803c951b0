-- uses: clean_patients, clean_encounters, updated_patients, updated_encounters
-- Encounters of registered patients with their age, by the extract ('published') and after all updates ('updated').
SELECT *, year(began) - year(birthdate) - (strftime(began, '%m%d') < strftime(birthdate, '%m%d'))::INT AS age
FROM (
    SELECT 'published' AS release, * FROM clean_encounters JOIN clean_patients USING (patient_id)
    UNION ALL BY NAME SELECT 'updated' AS release, * FROM updated_encounters JOIN updated_patients USING (patient_id)
)
