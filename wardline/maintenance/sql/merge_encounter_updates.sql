-- uses: updated_encounters
SELECT
    patient_id, encounter_id, code AS encounter_code, description AS encounter_description,
    began AS encounter_start_timestamp, ended AS encounter_stop_timestamp, reason AS encounter_reason,
    update_id AS last_update_id
FROM updated_encounters
