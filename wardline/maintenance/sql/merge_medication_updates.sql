-- uses: updated_medications
SELECT
    patient_id, encounter_id, code AS medication_code, description AS medication_description,
    since AS medication_start_date, until AS medication_stop_date, update_id AS last_update_id
FROM updated_medications
