-- uses: readings
-- The extract's encounters, with a null update_id, and all their updates, cleaned.
WITH sent AS (
    SELECT NULL::BIGINT AS update_id, false AS is_deleted, * FROM raw_encounters
    UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM encounter_updates
), given AS (
    SELECT update_id, is_deleted, nullif(nullif(COLUMNS(* EXCLUDE (update_id, is_deleted)), ''), 'NA') FROM sent
)
SELECT DISTINCT
    patient AS patient_id, id AS encounter_id, code, description,
    (SELECT as_timestamp FROM readings WHERE text = start_time) AS began,
    (SELECT as_timestamp FROM readings WHERE text = stop_time) AS ended,
    reasondescription AS reason, encounterclass, provider,
    (SELECT as_number FROM readings WHERE text = base_cost) AS cost,
    update_id, is_deleted
FROM given
