WITH products AS (
    SELECT code, lower(description) AS product, count(*) AS n
    FROM raw_medications WHERE code NOT IN ('', 'NA') AND description NOT IN ('', 'NA') GROUP BY ALL
)
SELECT
    code AS medication_code, sum(n)::BIGINT AS row_count, count(*) AS description_count,
    first(product ORDER BY n DESC, product) AS top_description,
    sum(if(regexp_matches(product, 'hydromorphone|fentanyl|oxycodone-acetaminophen'), n, 0))::BIGINT AS opioid_rows,
    opioid_rows NOT IN (0, row_count) AS mixed_opioid
FROM products
GROUP BY code
HAVING description_count > 1
