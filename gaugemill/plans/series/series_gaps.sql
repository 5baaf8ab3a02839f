-- uses: points
WITH spaced AS (
    SELECT name, source, cpu,
           lag(timestamp) OVER (PARTITION BY name, source, cpu ORDER BY timestamp) AS last_ts,
           timestamp AS next_ts
    FROM points
)
SELECT *, quantile_disc(next_ts - last_ts, 0.5) OVER (PARTITION BY name, source, cpu) AS step,
       (next_ts - last_ts) // step - 1 AS missed
FROM spaced
QUALIFY next_ts - last_ts > 3 * step
