-- uses: medication_versions
SELECT * EXCLUDE (update_id, is_deleted) FROM medication_versions WHERE update_id IS NULL
