-- uses: readings
WITH keyed AS (
    SELECT 'raw_patients' AS dataset, id AS key, birthdate AS text FROM raw_patients
    UNION ALL SELECT 'raw_encounters', id, start_time FROM raw_encounters
    UNION ALL SELECT dataset, concat_ws('|', patient, encounter, code, start_date), start_date FROM (
        SELECT 'raw_medications' AS dataset, * FROM raw_medications
        UNION ALL BY NAME SELECT DISTINCT 'raw_medications_deduped' AS dataset, * FROM raw_medications
        UNION ALL BY NAME SELECT 'raw_allergies' AS dataset, * FROM raw_allergies
        UNION ALL BY NAME SELECT 'raw_procedures' AS dataset, *, procedure_date AS start_date FROM raw_procedures
    )
), dated AS (
    SELECT dataset, key, if(dataset = 'raw_encounters', as_timestamp::DATE, as_date) AS day
    FROM keyed LEFT JOIN readings USING (text)
), widths (dataset, column_count) AS (
    VALUES ('raw_patients', 20::BIGINT), ('raw_encounters', 11), ('raw_medications', 11),
        ('raw_medications_deduped', 11), ('raw_allergies', 6), ('raw_procedures', 8)
)
SELECT
    dataset, count(key) AS row_count, column_count, count(DISTINCT key) AS distinct_keys,
    row_count - distinct_keys AS duplicate_count, min(day) AS min_date, max(day) AS max_date,
    row_count - count(day) AS null_date_count
FROM widths LEFT JOIN dated USING (dataset)
GROUP BY dataset, column_count
