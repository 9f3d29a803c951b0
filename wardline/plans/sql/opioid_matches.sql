-- uses: taken_at_visit
SELECT DISTINCT
    patient_id, encounter_id, code AS opioid_code, description AS medication_description,
    since AS medication_start_date, until AS medication_stop_date
FROM taken_at_visit
WHERE is_opioid
