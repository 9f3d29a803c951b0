-- uses: cohort_visits
WITH followed AS (
    SELECT
        opioid, came_back::DATE - ended::DATE AS back_on,
        least(back_on, deathdate - ended::DATE, DATE '2025-12-31' - ended::DATE, 90) AS last_day
    FROM cohort_visits
    WHERE ended >= began AND year(ended) <= 2025 AND coalesce(deathdate > ended::DATE, true)
), days AS (
    SELECT
        opioid AS current_opioid_ind, d::INT AS day_no, count(*) FILTER (last_day >= d) AS at_risk,
        count(*) FILTER (last_day = d AND back_on = d) AS readmitted,
        count(*) FILTER (last_day = d AND back_on IS DISTINCT FROM d) AS censored
    FROM followed, range(91) calendar (d) GROUP BY ALL
)
SELECT
    *,
    product(1 - readmitted / greatest(at_risk, 1)) OVER (PARTITION BY current_opioid_ind ORDER BY day_no) AS survival
FROM days
