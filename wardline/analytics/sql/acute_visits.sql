-- uses: clean_encounters
SELECT * FROM clean_encounters
WHERE encounterclass IN ('emergency', 'inpatient') AND patient_id IS NOT NULL AND ended >= began
