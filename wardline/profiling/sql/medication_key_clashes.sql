-- uses: readings
WITH cleaned AS (
    SELECT
        nullif(nullif(patient, ''), 'NA') AS patient_id, nullif(nullif(encounter, ''), 'NA') AS encounter_id,
        nullif(nullif(code, ''), 'NA') AS medication_code,
        (SELECT as_date FROM readings WHERE text = start_date) AS medication_start_date,
        (nullif(nullif(description, ''), 'NA'), (SELECT as_date FROM readings WHERE text = stop_date)) AS rest,
        r AS as_written
    FROM raw_medications r
)
SELECT
    patient_id, encounter_id, medication_code, medication_start_date, count(*) AS row_count,
    count(DISTINCT as_written) AS raw_versions, count(DISTINCT rest) AS normalized_versions,
    CASE 1 WHEN raw_versions THEN 'exact_copies' WHEN normalized_versions THEN 'merged_by_normalization'
        ELSE 'conflict' END AS clash_type
FROM cleaned
GROUP BY 1, 2, 3, 4
HAVING row_count > 1
