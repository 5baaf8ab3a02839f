-- uses: points
WITH spaced AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY name, source, cpu ORDER BY timestamp)
              AS spacing
    FROM points
)
SELECT name, source, cpu, count(*) AS n_points, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts, arg_max(value, timestamp) AS last_value,
       list(spacing ORDER BY spacing NULLS LAST)[(count(spacing) + 1) // 2] AS step,
       NOT bool_or(make_timestamp(timestamp * 1000000)::DATE = DATE '2021-11-01') AS stale
FROM spaced
GROUP BY name, source, cpu
