-- uses: first_visits, taken_at_visit
-- Frequent sets are grown one code at a time, each carrying the list of its patients.
WITH RECURSIVE holders AS (
    SELECT t.code, list(DISTINCT t.patient_id) AS who
    FROM taken_at_visit t SEMI JOIN first_visits USING (encounter_id) WHERE t.code IS NOT NULL GROUP BY ALL
), baskets AS (
    SELECT count(*) AS n, greatest(2, ceil(count(*) / 500)) AS needed FROM first_visits
), frequent AS (
    SELECT [code] AS items, who FROM holders, baskets WHERE len(who) >= needed
    UNION ALL
    SELECT list_append(items, code), list_intersect(f.who, h.who)
    FROM frequent f JOIN holders h ON h.code > items[-1], baskets
    WHERE len(list_intersect(f.who, h.who)) >= needed
)
SELECT array_to_string(items, '|') AS codes, len(items)::INT AS set_size, len(who) AS patients, len(who) / n AS support
FROM frequent, baskets
