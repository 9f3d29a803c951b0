-- uses: normalize_encounters, normalize_medications, normalize_patients, cohort_visits
SELECT table_name, column_name, count(*) AS na_row_count
FROM (
    UNPIVOT (
        SELECT 'encounters' AS table_name, COLUMNS(*)::VARCHAR FROM normalize_encounters
        UNION ALL BY NAME SELECT 'medications' AS table_name, COLUMNS(*)::VARCHAR FROM normalize_medications
        UNION ALL BY NAME SELECT 'patients' AS table_name, COLUMNS(*)::VARCHAR FROM normalize_patients
        UNION ALL BY NAME SELECT 'overdose_cohort' AS table_name, patient_id, encounter_id FROM cohort_visits
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text
)
WHERE regexp_full_match(text, ' *[nN][aA] *')
GROUP BY ALL
