WITH texts AS (
    SELECT 'document' AS side, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, item_id::VARCHAR, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, doc_id, item_id, row_number() OVER () AS row_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS size,
        unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
    FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM item_starts
), document_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split WHERE side = 'document'
), ahead AS (
    SELECT row_id, start,
        list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM document_words
), passages AS (
    SELECT row_id, start, array_to_string(words[1:size], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hit_words AS (
    SELECT row_id, item_id, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_id)
WHERE side = 'document'
