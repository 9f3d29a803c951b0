-- uses: clean_patients, clean_encounters, clean_procedures, clean_medications, readings, cohort_visits
WITH events (patient_id, turn, event_type, event_time, end_time, encounter_id, code, description) AS (
    SELECT patient_id, 2, 'encounter', began, ended, encounter_id, code, description FROM clean_encounters
    UNION SELECT patient_id, 1, 'birth', birthdate, NULL, NULL, NULL, NULL FROM clean_patients
    UNION SELECT patient, 3, 'procedure', procedure_date, NULL, encounter, code, description FROM clean_procedures
    UNION SELECT patient_id, 4, 'medication', since, until, encounter_id, code, description FROM clean_medications
    UNION SELECT
        patient, 5, 'allergy', (SELECT as_date FROM readings WHERE text = start_date),
        (SELECT as_date FROM readings WHERE text = stop_date), encounter, code, description
    FROM (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM raw_allergies)
    UNION SELECT patient_id, 6, 'death', deathdate, NULL, NULL, NULL, NULL FROM clean_patients
)
SELECT
    patient_id,
    row_number() OVER (
        PARTITION BY patient_id ORDER BY event_time::DATE, turn, event_time, encounter_id, code, description, end_time
    ) AS event_no,
    event_type, event_time, end_time, encounter_id, code, description,
    event_time::DATE - (SELECT min(began)::DATE FROM cohort_visits v WHERE v.patient_id = e.patient_id) AS days_from_index
FROM events e
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
