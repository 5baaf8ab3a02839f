-- uses: points
WITH marked AS (
    SELECT *, lag(value) OVER series >= 90 AND timestamp - lag(timestamp) OVER series <= 3600
              AS continues
    FROM points
    WHERE name IN ('host_cpu', 'host_mem', 'guest_cpu', 'guest_mem')
    WINDOW series AS (PARTITION BY name, source, cpu ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY name, source, cpu ORDER BY timestamp) AS episode
    FROM marked WHERE value >= 90
)
SELECT name, source, cpu, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
       count(*) AS n_points, max(value) AS peak,
       first(timestamp ORDER BY value DESC, timestamp) AS peak_ts, avg(value) AS avg
FROM numbered
GROUP BY name, source, cpu, episode
HAVING n_points >= 3
