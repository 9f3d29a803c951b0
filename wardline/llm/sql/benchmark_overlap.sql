WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE len(words) > 0
), text_words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), passages AS (
    SELECT row_no, start, size,
        string_agg(word, ' ') OVER (PARTITION BY row_no, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS passage
    FROM text_words, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (size, passage))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.row_no = hits.row_no
