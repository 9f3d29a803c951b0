-- uses: acute_visits
WITH openers AS (
    SELECT DISTINCT patient_id, began AS stay_start FROM acute_visits v
    WHERE NOT EXISTS (
        FROM acute_visits e
        WHERE e.patient_id = v.patient_id AND e.began < v.began AND v.began <= e.ended + INTERVAL 24 HOUR
    )
)
SELECT
    v.patient_id, stay_start, max(ended) AS stay_stop, count(*) AS encounters,
    max((reason IS NOT DISTINCT FROM 'Drug overdose')::INT) AS overdose_ind
FROM acute_visits v ASOF JOIN openers ON openers.patient_id = v.patient_id AND v.began >= stay_start
GROUP BY ALL
