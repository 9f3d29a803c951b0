-- uses: cohort_visits, clean_encounters, clean_procedures, readings
SELECT
    v.patient_id, v.encounter_id, earlier.* EXCLUDE (last_overdose),
    v.began::DATE - last_overdose AS days_since_overdose,
    (
        SELECT count(DISTINCT procedure_date::VARCHAR || p.code) FROM clean_procedures p
        WHERE p.patient = v.patient_id AND v.began::DATE - procedure_date BETWEEN 1 AND 365
    ) AS procedures_365,
    (
        SELECT count(DISTINCT a.code) FROM raw_allergies a
        JOIN readings since ON since.text = a.start_date LEFT JOIN readings until ON until.text = a.stop_date
        WHERE a.patient = v.patient_id AND a.code NOT IN ('', 'NA')
            AND since.as_date < v.began::DATE AND coalesce(until.as_date >= v.began::DATE, true)
    ) AS active_allergies
FROM cohort_visits v,
LATERAL (
    SELECT
        count(*) FILTER (is_recent) AS encounters_365,
        count(*) FILTER (is_recent AND class = 'emergency') AS emergency_365,
        count(overdose_day) AS prior_overdoses, max(overdose_day) AS last_overdose
    FROM (
        SELECT
            e.began >= v.began - INTERVAL 365 DAY AS is_recent, e.encounterclass AS class,
            CASE WHEN e.reason = 'Drug overdose' THEN e.began::DATE END AS overdose_day
        FROM clean_encounters e WHERE e.patient_id = v.patient_id AND e.began < v.began
    )
) earlier
