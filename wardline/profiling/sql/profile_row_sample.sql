-- uses: declared_cells
WITH whole_rows AS (
    SELECT dataset, row_no, list((text IS NULL, coalesce(text, '')) ORDER BY column_no) AS sort_key
    FROM declared_cells WHERE row_no IS NOT NULL GROUP BY ALL
), first_ten AS (
    SELECT dataset, row_no, (row_number() OVER (PARTITION BY dataset ORDER BY sort_key))::INT AS sample_no
    FROM whole_rows QUALIFY sample_no <= 10
)
SELECT dataset, sample_no, column_name, text AS cell_text FROM first_ten JOIN declared_cells USING (dataset, row_no)
