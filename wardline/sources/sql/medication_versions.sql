-- uses: readings
-- The extract's prescriptions, with a null update_id, and all their updates, cleaned.
WITH sent AS (
    SELECT NULL::BIGINT AS update_id, false AS is_deleted, * FROM raw_medications
    UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM medication_updates
), given AS (
    SELECT update_id, is_deleted, nullif(nullif(COLUMNS(* EXCLUDE (update_id, is_deleted)), ''), 'NA') FROM sent
)
SELECT DISTINCT
    patient AS patient_id, encounter AS encounter_id, code, description,
    (SELECT as_date FROM readings WHERE text = start_date) AS since,
    (SELECT as_date FROM readings WHERE text = stop_date) AS until,
    coalesce(regexp_matches(lower(description), 'hydromorphone|fentanyl|oxycodone-acetaminophen'), false) AS is_opioid,
    update_id, is_deleted
FROM given
