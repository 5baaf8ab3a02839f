WITH
texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
),
placed AS (
    SELECT id, is_item, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
ahead AS (
    SELECT id, is_item, n_words, place, list(word) OVER (
        PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM placed
),
item_windows AS (
    SELECT DISTINCT id AS item_id, next_ten AS words
    FROM ahead
    WHERE is_item AND len(next_ten) = least(n_words, 10)
),
document_windows AS (
    SELECT id AS doc_id, place, next_ten[:width] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS width FROM item_windows)
        ON width <= len(next_ten)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(words))) AS place
    FROM document_windows JOIN item_windows USING (words)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON id = doc_id
WHERE NOT is_item
