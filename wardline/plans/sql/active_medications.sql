-- uses: taken_at_visit
SELECT
    patient_id, encounter_id, began AS encounter_start_timestamp, code AS medication_code,
    description AS medication_description, since AS medication_start_date, until AS medication_stop_date
FROM taken_at_visit
