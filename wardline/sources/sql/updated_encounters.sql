-- uses: encounter_versions
SELECT * FROM encounter_versions
QUALIFY rank() OVER (PARTITION BY encounter_id ORDER BY update_id DESC NULLS LAST) = 1 AND NOT is_deleted
