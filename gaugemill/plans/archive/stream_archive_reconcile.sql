-- uses: archived, streamed
WITH stored AS (
    SELECT name, source, cpu, timestamp, max(usage_average) FILTER (finite) AS value
    FROM archived WHERE dated AND name IS NOT NULL AND source IS NOT NULL GROUP BY ALL
), live AS (
    SELECT name, source, cpu, timestamp, max(usage_average) FILTER (finite) AS value
    FROM streamed WHERE dated AND name IS NOT NULL AND source IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.name, s.name) AS name,
       coalesce(l.timestamp, s.timestamp) // 3600 * 3600 AS hour_start,
       count(*) FILTER (l.name = s.name AND l.value IS NOT DISTINCT FROM s.value) AS n_same,
       count(*) FILTER (l.name = s.name AND l.value IS DISTINCT FROM s.value) AS n_different,
       count(*) FILTER (s.name IS NULL) AS n_stream_only,
       count(*) FILTER (l.name IS NULL) AS n_archive_only
FROM stored s FULL JOIN live l
  ON l.name = s.name AND l.source = s.source AND l.cpu IS NOT DISTINCT FROM s.cpu
     AND l.timestamp = s.timestamp
GROUP BY ALL
