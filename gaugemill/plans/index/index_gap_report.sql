-- uses: indexed
WITH times AS (
    SELECT DISTINCT index_name, name, timestamp,
           dense_rank() OVER (PARTITION BY index_name ORDER BY timestamp) AS place
    FROM indexed WHERE placed
)
SELECT index_name, name, lag(timestamp) OVER metric AS last_ms, timestamp AS next_ms,
       (next_ms - 1) // 5000 - last_ms // 5000 AS missing_windows,
       place = lag(place) OVER metric + 1 AS whole_index
FROM times
WINDOW metric AS (PARTITION BY index_name, name ORDER BY timestamp)
QUALIFY next_ms - last_ms > 5000
