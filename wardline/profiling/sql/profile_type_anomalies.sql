-- uses: raw_cells
WITH likely AS (
    SELECT
        dataset, column_name, kind AS likely_type,
        (sum(count(*)) OVER (PARTITION BY dataset, column_name))::BIGINT AS value_count
    FROM raw_cells WHERE kind <> 'missing' GROUP BY dataset, column_name, kind
    QUALIFY kind <> 'text' AND count(*) * 100 >= value_count * 95
), strays AS (
    SELECT likely.*, text, count(*) AS n
    FROM likely JOIN raw_cells USING (dataset, column_name) WHERE kind NOT IN ('missing', likely_type) GROUP BY ALL
)
SELECT
    dataset, column_name, likely_type, value_count, sum(n)::BIGINT AS failures, count(*) AS distinct_failures,
    first(text ORDER BY n DESC, text) AS top_failure
FROM strays
GROUP BY ALL
