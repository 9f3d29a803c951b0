-- uses: acute_visits
SELECT
    v.reason AS encounter_reason, year(v.began)::INT AS visit_year, count(DISTINCT v.encounter_id) AS visits,
    count(DISTINCT v.encounter_id) FILTER (r.began <= v.ended + INTERVAL 30 DAY) AS readmit_30,
    count(DISTINCT v.encounter_id) FILTER (r.began IS NOT NULL) AS readmit_90,
    count(DISTINCT v.encounter_id) FILTER (r.reason = v.reason) AS same_reason_90
FROM acute_visits v
LEFT JOIN acute_visits r ON r.patient_id = v.patient_id AND r.began > v.ended AND r.began <= v.ended + INTERVAL 90 DAY
GROUP BY ALL
