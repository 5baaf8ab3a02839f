-- uses: points, streamed
WITH baselines AS (
    SELECT name, source, cpu, timestamp // 3600 % 24 AS hour_of_day, avg(value) AS expected,
           stddev_samp(value) AS stddev
    FROM points
    WHERE timestamp < epoch(TIMESTAMP '2021-11-01 23:00:00')
    GROUP BY ALL
    HAVING count(*) >= 5 AND min(value) < max(value)
)
SELECT seq, s.name, s.source, s.cpu, usage_average AS value, expected, stddev,
       (usage_average - expected) / stddev AS score
FROM streamed s JOIN baselines b
  ON b.name = s.name AND b.source = s.source AND b.cpu IS NOT DISTINCT FROM s.cpu
     AND hour_of_day = timestamp // 3600 % 24
WHERE dated AND finite AND round(abs(score), 9) > 3
