-- uses: normalize_encounters
SELECT
    encounter_id, patient_id, COLUMNS('_timestamp$'), encounter_reason,
    CASE
        WHEN patient_id IS NULL THEN 'no_patient' WHEN encounter_start_timestamp IS NULL THEN 'no_start' ELSE 'accepted'
    END AS status
FROM normalize_encounters
