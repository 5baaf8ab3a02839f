WITH roots AS (
    SELECT seq, CASE WHEN json_valid(payload) THEN payload::JSON END AS value FROM stream_records
), members AS (
    SELECT seq, unnest(json_keys(value)) AS top_key, unnest(json_extract(value, '$.*')) AS value
    FROM roots WHERE json_type(value) = 'OBJECT'
), entries AS (
    SELECT 0 AS depth, NULL AS top_key, NULL AS sub_key, value, seq FROM roots
    UNION ALL
    SELECT 1, top_key, NULL, value, seq FROM members
    UNION ALL
    SELECT 2, top_key, unnest(json_keys(value)), unnest(json_extract(value, '$.*')), seq
    FROM members WHERE json_type(value) = 'OBJECT'
)
SELECT depth, top_key, sub_key,
       CASE WHEN value IS NULL THEN 'malformed'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS n, min(seq) AS first_seq
FROM entries
GROUP BY ALL
