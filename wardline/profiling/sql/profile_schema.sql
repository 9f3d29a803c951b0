-- uses: declared_cells
WITH found AS (
    SELECT
        dataset, column_name, column_no, bool_or(text = 'NA') AS has_placeholder,
        CASE
            WHEN count(DISTINCT nullif(kind, 'missing')) <> 1 THEN 'text'
            WHEN bool_or(kind = 'number') AND NOT bool_or(contains(text, '.')) THEN 'integer'
            ELSE min(nullif(kind, 'missing'))
        END AS fits,
        count(*) FILTER (regexp_full_match(text, '0[0-9]+')) AS leading_zero_values
    FROM declared_cells GROUP BY ALL
)
SELECT
    dataset, column_name, column_no, if(has_placeholder, 'text', fits) AS raw_type,
    if(column_name = 'code', 'text', fits) AS pinned_type, leading_zero_values
FROM found
