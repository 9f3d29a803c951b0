-- Every cell of the five raw tables, and the narrowest type that its text has.
WITH cells AS (
    SELECT 'raw_patients' AS dataset, * FROM (SELECT row_number() OVER () AS row_no, * FROM raw_patients)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'raw_encounters', * FROM (SELECT row_number() OVER () AS row_no, * FROM raw_encounters)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'raw_medications', * FROM (SELECT row_number() OVER () AS row_no, * FROM raw_medications)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'raw_allergies', * FROM (SELECT row_number() OVER () AS row_no, * FROM raw_allergies)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'raw_procedures', * FROM (SELECT row_number() OVER () AS row_no, * FROM raw_procedures)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), tried AS (
    SELECT *, try_strptime(text, ['%Y-%m-%d', '%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S']) AS t
    FROM cells
)
SELECT *, CASE
    WHEN coalesce(text, '') IN ('', 'NA') THEN 'missing'
    WHEN regexp_full_match(text, '-?[0-9]{1,12}([.][0-9]{1,2})?') THEN 'number'
    WHEN year(t) > 0 AND text = t::DATE::VARCHAR THEN 'date'
    WHEN year(t) > 0 AND text IN (
        t::VARCHAR, replace(t::VARCHAR, ' ', 'T') || 'Z', replace(t::VARCHAR, ' ', 'T')[:16] || 'Z'
    ) THEN 'timestamp'
    ELSE 'text'
END AS kind
FROM tried
