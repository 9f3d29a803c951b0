-- uses: clean_patients, clean_encounters
SELECT
    y::INT AS visit_year, state_name, count(DISTINCT p.patient_id) AS population,
    count(e.encounter_id) AS overdose_visits, count(DISTINCT e.patient_id) AS overdose_patients,
    100000 * overdose_patients / population AS patients_per_100k
FROM (SELECT *, unnest(range(2000, 2026)) AS y FROM clean_patients) p
LEFT JOIN clean_encounters e ON e.patient_id = p.patient_id AND year(e.began) = y AND e.reason = 'Drug overdose'
WHERE y - year(birthdate) - (strftime(birthdate, '%m%d') > '0701')::INT BETWEEN 18 AND 35
    AND coalesce(deathdate >= make_date(y, 7, 1), true)
GROUP BY y, state_name
