-- uses: points
WITH stretches AS (
    SELECT *, lead(timestamp) OVER series AS end_ts, lead(value) OVER series AS end_value
    FROM points
    WINDOW series AS (PARTITION BY name, source, cpu ORDER BY timestamp)
    QUALIFY end_ts - timestamp <= 21600
), inside AS (
    SELECT *, unnest(range((timestamp // 3600 + 1) * 3600, end_ts, 3600)) AS grid_ts FROM stretches
)
SELECT name, source, cpu, timestamp AS grid_ts, value, false AS interpolated
FROM points WHERE timestamp % 3600 = 0
UNION ALL
SELECT name, source, cpu, grid_ts,
       value + (end_value - value) * (grid_ts - timestamp) / (end_ts - timestamp), true
FROM inside
