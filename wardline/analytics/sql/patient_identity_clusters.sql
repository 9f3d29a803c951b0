WITH RECURSIVE papers AS (
    SELECT * FROM (UNPIVOT (SELECT id, ssn, drivers, passport FROM raw_patients) ON ssn, drivers, passport)
    WHERE value NOT IN ('', 'NA') AND NOT (name = 'ssn' AND value = '000-00-0000')
), reached AS (
    SELECT id AS patient_id, id AS other FROM raw_patients
    UNION
    SELECT patient_id, b.id FROM reached JOIN papers a ON a.id = other JOIN papers b USING (name, value)
)
SELECT patient_id, min(other) AS person_id, count(*) AS record_count FROM reached GROUP BY ALL
