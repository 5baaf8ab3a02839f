-- uses: streamed
WITH lags AS (
    SELECT *, arrival_us // 1000 - 1000 * timestamp AS lag FROM streamed WHERE dated
)
SELECT partition_key, count(*) AS n,
       list(lag ORDER BY lag)[(n * 50 + 99) // 100] AS p50_ms,
       list(lag ORDER BY lag)[(n * 95 + 99) // 100] AS p95_ms,
       list(lag ORDER BY lag)[(n * 99 + 99) // 100] AS p99_ms,
       max(lag) AS max_ms, count(*) FILTER (lag < 0) AS n_ahead,
       count(*) FILTER (arrival_us // 5000000 <> timestamp // 5) AS n_other_window
FROM lags
GROUP BY partition_key
