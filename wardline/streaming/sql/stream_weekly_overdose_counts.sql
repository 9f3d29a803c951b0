-- uses: clean_encounters, clean_patients
SELECT
    began::DATE - (isodow(began) - 1)::INT AS week_start, coalesce(p.state_name, 'unknown') AS state_name,
    count(*) AS encounters, count(*) FILTER (reason = 'Drug overdose') AS overdoses,
    overdoses / encounters AS overdose_share
FROM clean_encounters LEFT JOIN clean_patients p USING (patient_id)
WHERE began IS NOT NULL
GROUP BY 1, 2
