-- uses: points
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name, source, cpu ORDER BY timestamp DESC)
              - row_number() OVER (PARTITION BY name, source, cpu, value ORDER BY timestamp DESC)
              AS run
    FROM points
)
SELECT name, source, cpu, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
       count(*) AS n_points, value, run = 0 AS ongoing
FROM numbered
GROUP BY name, source, cpu, value, run
HAVING n_points >= 6
