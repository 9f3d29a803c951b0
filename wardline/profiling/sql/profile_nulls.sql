-- uses: declared_cells
SELECT
    dataset, column_name, count(row_no) AS total_rows,
    count(row_no) FILTER (coalesce(text, '') = '') AS null_count,
    count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind <> 'missing' AND lower(trim(text, ' ')) = 'na') AS lookalike_count,
    100 * null_count / nullif(total_rows, 0) AS null_pct, 100 * missing_count / nullif(total_rows, 0) AS missing_pct
FROM declared_cells
GROUP BY dataset, column_name
