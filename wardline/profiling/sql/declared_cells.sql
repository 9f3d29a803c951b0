-- uses: raw_cells
-- The cells with their dictionary entries. A column of an empty table has one row, with a null row_no.
SELECT * FROM (SELECT * RENAME (column_label AS column_name) FROM field_dictionary)
LEFT JOIN raw_cells USING (dataset, column_name)
