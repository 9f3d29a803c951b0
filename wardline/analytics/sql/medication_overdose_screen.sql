-- uses: clean_patients, clean_medications, cohort_visits
WITH study_days AS (
    SELECT patient_id, day, (patient_id, day) IN (SELECT (patient_id, began::DATE) FROM cohort_visits) AS overdosed
    FROM (
        SELECT *, birthdate + unnest(range(18 * 365, 36 * 366))::INT AS day
        FROM clean_patients SEMI JOIN clean_medications USING (patient_id)
    )
    WHERE day BETWEEN DATE '1999-07-16' AND least(deathdate, DATE '2025-12-31')
        AND year(day) - year(birthdate) - ((month(day), day(day)) < (month(birthdate), day(birthdate)))::INT
            BETWEEN 18 AND 35
), strata AS (
    FROM (
        SELECT patient_id, code, count(DISTINCT day) AS days_on, count(DISTINCT day) FILTER (overdosed) AS overdoses_on
        FROM study_days JOIN clean_medications USING (patient_id)
        WHERE code IS NOT NULL AND since < day AND coalesce(until >= day, true)
        GROUP BY ALL
    )
    JOIN (SELECT patient_id, count(*) AS days, count(*) FILTER (overdosed) AS overdoses FROM study_days GROUP BY ALL)
        USING (patient_id)
)
SELECT
    code AS medication_code, count(*) AS patients,
    sum(days_on)::BIGINT AS exposed_days, sum(days - days_on)::BIGINT AS unexposed_days,
    sum(overdoses_on)::BIGINT AS exposed_overdoses, sum(overdoses - overdoses_on)::BIGINT AS unexposed_overdoses,
    sum(overdoses_on * (days - days_on) / days) / nullif(sum((overdoses - overdoses_on) * days_on / days), 0) AS rate_ratio
FROM strata
GROUP BY code
