-- uses: declared_cells
WITH typed AS (
    SELECT
        dataset, column_name, row_no,
        CASE WHEN declared_type = 'number' AND kind = 'number' THEN text::DECIMAL(18, 2) END AS number,
        CASE
            WHEN declared_type = 'text' AND kind <> 'missing' THEN text
            WHEN declared_type = 'date' AND kind = 'date' THEN text
            WHEN declared_type = 'timestamp' AND kind = 'timestamp' THEN t::VARCHAR
            ELSE number::VARCHAR
        END AS written
    FROM declared_cells
)
SELECT
    dataset, column_name, count(written) AS value_count, count(DISTINCT written) AS distinct_count,
    100 * (count(row_no) - count(written)) / nullif(count(row_no), 0) AS null_pct,
    coalesce(min(number)::VARCHAR, min(written)) AS min_value,
    coalesce(max(number)::VARCHAR, max(written)) AS max_value,
    avg(number) AS mean_value, stddev_samp(number) AS std_value,
    quantile_disc(number, 0.25)::DOUBLE AS q25, quantile_disc(number, 0.5)::DOUBLE AS q50,
    quantile_disc(number, 0.75)::DOUBLE AS q75
FROM typed
GROUP BY ALL
