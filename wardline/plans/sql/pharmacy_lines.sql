-- Every non-empty line of the pharmacy files with its fields, and its file's header.
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM medication_files)
), parsed AS (
    SELECT *, [
        CASE WHEN f LIKE '"%",' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
        FOR f IN regexp_extract_all(line || ',', '("[^"]*"|[^",])*,')
    ] AS fields
    FROM lines WHERE line <> ''
)
SELECT
    p.file_id, p.line_no, p.fields,
    [CASE upper(name) WHEN 'BASE_COST' THEN 'COST' ELSE upper(name) END FOR name IN h.fields] AS header,
    len(p.fields) <> len(h.fields) OR len(string_split(p.line, '"')) % 2 = 0 AS is_broken
FROM parsed p JOIN parsed h ON h.file_id = p.file_id AND h.line_no = 1
