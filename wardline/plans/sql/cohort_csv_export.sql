-- uses: export_projection
SELECT
    row_number() OVER (ORDER BY HOSPITAL_ENCOUNTER_DATE, PATIENT_ID, ENCOUNTER_ID) AS line_no,
    array_to_string([
        CASE WHEN regexp_matches(f, '[,"\r\n]') THEN '"' || replace(f, '"', '""') || '"' ELSE coalesce(f, '') END
        FOR f IN fields
    ], ',') AS line_text
FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM export_projection)
