-- uses: indexed
SELECT index_name, name, timestamp,
       last(doc_id ORDER BY indexed_ts, doc_id) AS doc_id,
       last(body ORDER BY indexed_ts, doc_id) AS body,
       count(*) AS copies, count(DISTINCT body) > 1 AS conflicting,
       sha256(to_json([index_name, name, timestamp::VARCHAR])::VARCHAR) AS stable_id
FROM indexed
WHERE placed
GROUP BY index_name, name, timestamp
