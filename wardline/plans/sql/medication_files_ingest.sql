-- uses: pharmacy_lines
WITH bound AS (
    SELECT file_id, line_no, [
        nullif(nullif(fields[list_position(header, name)], ''), 'NA')
        FOR name IN ['PATIENT', 'ENCOUNTER', 'CODE', 'DESCRIPTION', 'START', 'STOP', 'COST', 'DISPENSES']
    ] AS v
    FROM pharmacy_lines
    WHERE line_no > 1 AND NOT is_broken AND list_has_all(header, ['START', 'PATIENT', 'CODE', 'DESCRIPTION'])
)
SELECT
    file_id, line_no, v[1] AS patient_id, v[2] AS encounter_id, v[3] AS medication_code, v[4] AS medication_description,
    CASE WHEN len(v[5]) = 10 AND try_cast(v[5] AS DATE)::VARCHAR = v[5] THEN v[5]::DATE END AS medication_start_date,
    CASE WHEN len(v[6]) = 10 AND try_cast(v[6] AS DATE)::VARCHAR = v[6] THEN v[6]::DATE END AS medication_stop_date,
    CASE WHEN regexp_full_match(v[7], '-?[0-9]{1,12}([.][0-9]{1,2})?') THEN v[7]::DECIMAL(18, 2) END AS base_cost,
    CASE WHEN regexp_full_match(v[8], '-?[0-9]{1,12}') THEN v[8]::BIGINT END AS dispenses
FROM bound
