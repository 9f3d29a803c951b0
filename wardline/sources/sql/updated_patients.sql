-- uses: readings
SELECT
    id AS patient_id,
    (SELECT as_date FROM readings WHERE text = latest.birthdate) AS birthdate,
    (SELECT as_date FROM readings WHERE text = latest.deathdate) AS deathdate
FROM (
    SELECT * FROM (SELECT *, false AS is_deleted FROM raw_patients UNION ALL BY NAME SELECT * FROM patient_updates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC NULLS LAST) = 1
) latest
WHERE NOT is_deleted
