-- uses: streamed
WITH used AS (
    SELECT name, source, cpu, timestamp, usage_average AS value
    FROM streamed
    WHERE finite AND timely AND source IS NOT NULL
      AND name IN ('host_cpu', 'host_mem', 'guest_cpu', 'guest_mem')
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY name, source, cpu ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), spells AS (
    -- A spell ends with a value below 80 and holds at most one alert.
    SELECT *,
           count(*) FILTER (value < 80)
               OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell,
           count(*) FILTER (value >= 90) OVER (series ROWS 2 PRECEDING) = 3 AS third_high
    FROM used
    WINDOW series AS (PARTITION BY name, source, cpu ORDER BY timestamp)
), opened AS (
    SELECT *, min(timestamp) FILTER (third_high) OVER (PARTITION BY name, source, cpu, spell)
              AS opened_ts
    FROM spells
)
SELECT name, source, cpu, opened_ts, max(timestamp) FILTER (value < 80) AS cleared_ts,
       max(value) AS peak
FROM opened
WHERE timestamp >= opened_ts
GROUP BY ALL
