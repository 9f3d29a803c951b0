-- uses: normalize_encounters
SELECT patient_id, encounter_id, COLUMNS('_timestamp$'), encounter_description
FROM normalize_encounters
WHERE encounter_reason = 'Drug overdose' AND encounter_start_timestamp::DATE > DATE '1999-07-15'
