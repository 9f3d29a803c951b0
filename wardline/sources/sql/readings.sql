-- What each text of a typed column reads as. A text has a type only if writing the value out gives the text back.
WITH texts AS (
    SELECT unnest([birthdate, deathdate]) AS text FROM raw_patients
    UNION SELECT unnest([birthdate, deathdate]) FROM patient_updates
    UNION SELECT unnest([start_time, stop_time, base_cost]) FROM raw_encounters
    UNION SELECT unnest([start_time, stop_time]) FROM encounter_updates
    UNION SELECT unnest([start_date, stop_date, base_cost, dispenses, totalcost]) FROM raw_medications
    UNION SELECT unnest([start_date, stop_date]) FROM medication_updates
    UNION SELECT unnest([start_date, stop_date]) FROM raw_allergies
    UNION SELECT unnest([procedure_date, base_cost]) FROM raw_procedures
), tried AS (
    SELECT text, try_strptime(text, ['%Y-%m-%d', '%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S']) AS t
    FROM texts
)
SELECT
    text,
    CASE WHEN year(t) > 0 AND text = t::DATE::VARCHAR THEN t::DATE END AS as_date,
    CASE WHEN year(t) > 0 AND text IN (
        t::VARCHAR, replace(t::VARCHAR, ' ', 'T') || 'Z', replace(t::VARCHAR, ' ', 'T')[:16] || 'Z'
    ) THEN t END AS as_timestamp,
    CASE WHEN regexp_full_match(text, '-?[0-9]{1,12}([.][0-9]{1,2})?') THEN text::DECIMAL(18, 2) END AS as_number
FROM tried
