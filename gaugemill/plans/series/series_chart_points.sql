-- uses: points
SELECT *, timestamp = min(timestamp) OVER bucket AS is_first,
       timestamp = max(timestamp) OVER bucket AS is_last,
       row_number() OVER (bucket ORDER BY value, timestamp) = 1 AS is_min,
       row_number() OVER (bucket ORDER BY value DESC, timestamp) = 1 AS is_max
FROM points
WINDOW bucket AS (PARTITION BY name, source, cpu, timestamp // 21600)
QUALIFY is_first OR is_last OR is_min OR is_max
