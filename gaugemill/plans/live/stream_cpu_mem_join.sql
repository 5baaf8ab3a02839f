-- uses: streamed
WITH usable AS (
    SELECT * FROM streamed WHERE finite AND timely AND source IS NOT NULL
)
SELECT c.seq AS cpu_seq, m.seq AS mem_seq, c.source, c.timestamp, c.usage_average AS cpu_usage,
       m.usage_average AS mem_usage,
       coalesce(c.usage_average >= 80 AND m.usage_average >= 80, false) AS pressured
FROM (SELECT * FROM usable WHERE name = 'host_cpu' AND cpu = 'total') c
LEFT JOIN (SELECT * FROM usable WHERE name = 'host_mem') m
  ON m.source = c.source AND m.timestamp >= c.timestamp - 10 AND m.timestamp <= c.timestamp + 10
