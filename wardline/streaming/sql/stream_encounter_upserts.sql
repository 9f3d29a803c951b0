-- uses: encounter_versions
SELECT
    encounter_id, update_id AS last_update_id, is_deleted, if(is_deleted, NULL, patient_id) AS patient_id,
    if(is_deleted, NULL, began) AS encounter_start_timestamp, if(is_deleted, NULL, ended) AS encounter_stop_timestamp,
    if(is_deleted, NULL, reason) AS encounter_reason, count(*) OVER versions AS version_count
FROM encounter_versions
WHERE update_id IS NOT NULL
WINDOW versions AS (PARTITION BY encounter_id)
QUALIFY update_id = max(update_id) OVER versions
