-- uses: overdose_cohort
SELECT
    column_name,
    CASE
        WHEN column_name LIKE '%id' THEN 'string' WHEN column_name LIKE '%timestamp' THEN 'timestamp_ntz'
        WHEN column_name LIKE '%ind' THEN 'int' ELSE 'bigint'
    END AS column_type,
    CASE column_name
        WHEN 'encounter_start_timestamp' THEN 'HOSPITAL_ENCOUNTER_DATE' WHEN 'encounter_stop_timestamp' THEN NULL
        WHEN 'first_readmission_timestamp' THEN 'FIRST_READMISSION_DATE' ELSE upper(column_name)
    END AS export_header,
    result_values,
    CASE WHEN export_header IS NOT NULL THEN result_values END AS export_values
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM overdose_cohort) ON COLUMNS(*) INTO NAME column_name VALUE result_values)
