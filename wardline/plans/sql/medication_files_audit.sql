-- uses: pharmacy_lines
WITH contents AS (
    SELECT
        file_id, header, count(*) - 1 AS records, count(*) FILTER (line_no > 1 AND is_broken) AS broken,
        sum(len([f FOR f IN fields IF f = 'NA'])) FILTER (line_no > 1 AND NOT is_broken) AS placeholders
    FROM pharmacy_lines GROUP BY ALL
)
SELECT
    file_id, coalesce(len(header), 0) AS header_fields,
    coalesce(array_to_string([
        name FOR name IN string_split(
            'START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION,COST,DISPENSES,TOTALCOST,REASONCODE,REASONDESCRIPTION', ','
        ) IF NOT list_contains(coalesce(header, []), name)
    ], ','), '') AS absent_columns,
    coalesce(records, 0) AS record_count, coalesce(broken, 0) AS broken_records,
    coalesce(placeholders, 0)::BIGINT AS na_fields,
    (
        SELECT min(o.file_id) FROM medication_files o
        WHERE o.csv_text = f.csv_text AND o.csv_text <> '' AND o.file_id < f.file_id
    ) AS copy_of
FROM medication_files f LEFT JOIN contents USING (file_id)
