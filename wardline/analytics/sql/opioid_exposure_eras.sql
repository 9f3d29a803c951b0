-- uses: clean_medications
WITH opioids AS (
    SELECT *, coalesce(until, DATE '9999-12-31') AS last_day
    FROM clean_medications WHERE is_opioid AND patient_id IS NOT NULL AND since <= last_day
), openers AS (
    SELECT DISTINCT patient_id, since AS era_start FROM opioids o
    WHERE NOT EXISTS (
        FROM opioids e WHERE e.patient_id = o.patient_id AND e.since < o.since AND o.since <= e.last_day + 30
    )
)
SELECT
    o.patient_id, era_start, if(bool_or(until IS NULL), NULL, max(until)) AS era_stop,
    count(DISTINCT (code, since)) AS prescriptions
FROM opioids o ASOF JOIN openers ON openers.patient_id = o.patient_id AND o.since >= era_start
GROUP BY ALL
