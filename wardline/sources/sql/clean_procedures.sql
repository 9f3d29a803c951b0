-- uses: readings
SELECT DISTINCT * REPLACE (
    (SELECT as_date FROM readings WHERE text = procedure_date) AS procedure_date,
    (SELECT as_number FROM readings WHERE text = base_cost) AS base_cost
)
FROM (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM raw_procedures)
