-- The records of both feeds, with the reason why each is no sample, or null.
WITH records AS (
    SELECT 'stream' AS origin, * FROM stream_records
    UNION ALL BY NAME
    SELECT 'lines' AS origin, * FROM feed_lines
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM records
)
SELECT *, CASE
    WHEN json_type(doc, '$.name') NOT IN ('VARCHAR', 'NULL') THEN 'bad_name'
    WHEN json_type(doc, '$.timestamp') <> 'NULL'
         AND (json_type(doc, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT')
              OR try_cast(doc ->> '$.timestamp' AS BIGINT) IS NULL)
        THEN 'bad_timestamp'
    WHEN json_type(doc, '$.fields') NOT IN ('OBJECT', 'NULL')
         OR len([v FOR v IN json_extract(doc, '$.fields.*') IF NOT regexp_full_match(
             v::VARCHAR, 'null|"(NaN|-?Infinity)"|"?-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"?')]) > 0
        THEN 'bad_fields'
    WHEN json_type(doc, '$.tags') NOT IN ('OBJECT', 'NULL')
         OR list_has_any(json_type(doc, '$.tags.*'), ['OBJECT', 'ARRAY'])
        THEN 'bad_tags'
    END AS member_fault, CASE
    WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
    WHEN doc IS NULL THEN 'malformed'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN NOT list_has_all(['name', 'timestamp', 'fields', 'tags'], json_keys(doc))
        THEN 'unknown_key'
    ELSE member_fault
    END AS reason
FROM parsed
