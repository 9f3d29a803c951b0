-- uses: medication_versions
SELECT * FROM medication_versions
QUALIFY rank() OVER (PARTITION BY patient_id, encounter_id, code, since ORDER BY update_id DESC NULLS LAST) = 1
    AND NOT is_deleted
