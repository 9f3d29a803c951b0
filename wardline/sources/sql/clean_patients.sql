-- uses: readings
SELECT
    id AS patient_id,
    (SELECT as_date FROM readings WHERE text = p.birthdate) AS birthdate,
    (SELECT as_date FROM readings WHERE text = p.deathdate) AS deathdate,
    CASE WHEN upper(gender) IN ('F', 'M') THEN upper(gender) ELSE 'unknown' END AS gender,
    coalesce(nullif(nullif(state_name, ''), 'NA'), 'unknown') AS state_name
FROM raw_patients p
