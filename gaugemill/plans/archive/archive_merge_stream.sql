-- uses: points, streamed
WITH live AS (
    SELECT name, source, cpu, timestamp, arg_max(usage_average, seq) AS value
    FROM streamed
    WHERE dated AND finite AND name IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(l.name, p.name) AS name, coalesce(l.source, p.source) AS source,
       coalesce(l.cpu, p.cpu) AS cpu, coalesce(l.timestamp, p.timestamp) AS timestamp,
       coalesce(l.value, p.value) AS usage_average,
       CASE WHEN l.value IS NULL THEN 'kept' WHEN p.value IS NULL THEN 'inserted'
            ELSE 'matched' END AS action
FROM points p FULL JOIN live l
  ON l.name = p.name AND l.source = p.source AND l.cpu IS NOT DISTINCT FROM p.cpu
     AND l.timestamp = p.timestamp
