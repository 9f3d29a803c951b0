-- uses: encounter_versions
SELECT * EXCLUDE (update_id, is_deleted) FROM encounter_versions WHERE update_id IS NULL
