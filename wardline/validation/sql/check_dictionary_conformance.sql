-- uses: declared_cells
WITH judged AS (
    SELECT
        dataset, column_name, row_no, is_required AND kind = 'missing' AS lacking,
        declared_type <> 'text' AND kind NOT IN ('missing', declared_type) AS misshapen
    FROM declared_cells
), set_aside AS (
    SELECT dataset, count(DISTINCT row_no) FILTER (lacking OR misshapen) AS quarantined_rows FROM judged GROUP BY ALL
)
SELECT
    dataset, column_name, count(row_no) AS row_count, count(*) FILTER (lacking) AS required_missing,
    count(*) FILTER (misshapen) AS malformed, if(required_missing + malformed > 0, 'FAIL', 'PASS') AS status,
    quarantined_rows
FROM judged JOIN set_aside USING (dataset)
GROUP BY dataset, column_name, quarantined_rows
