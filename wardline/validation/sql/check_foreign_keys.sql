-- uses: clean_encounters
WITH links AS (
    SELECT dataset, nullif(nullif(COLUMNS(['patient', 'encounter']), ''), 'NA') FROM (
        SELECT 'raw_encounters' AS dataset, patient, NULL::VARCHAR AS encounter FROM raw_encounters
        UNION ALL SELECT 'raw_medications', patient, encounter FROM raw_medications
        UNION ALL SELECT 'raw_allergies', patient, encounter FROM raw_allergies
        UNION ALL SELECT 'raw_procedures', patient, encounter FROM raw_procedures
    )
), followed AS (
    SELECT dataset, 'patient' AS column_label, patient AS link, p.id AS target, NULL::BOOLEAN AS is_wrong, 1 AS one
    FROM links LEFT JOIN raw_patients p ON p.id = patient
    UNION ALL SELECT dataset, 'encounter', encounter, e.encounter_id, e.patient_id <> patient, 1
    FROM links LEFT JOIN clean_encounters e ON e.encounter_id = encounter
)
SELECT
    dataset, column_label AS column_name, count(one) AS row_count, count(one) - count(link) AS missing_links,
    count(link) - count(target) AS orphan_rows, count(DISTINCT link) - count(DISTINCT target) AS orphan_ids,
    CASE WHEN column_label = 'encounter' THEN count(*) FILTER (is_wrong) END AS wrong_patient_rows
FROM field_dictionary LEFT JOIN followed USING (dataset, column_label)
WHERE column_label IN ('patient', 'encounter')
GROUP BY dataset, column_label
