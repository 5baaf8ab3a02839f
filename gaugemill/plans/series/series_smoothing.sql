-- uses: points
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY name, source, cpu) AS series,
           row_number() OVER (PARTITION BY name, source, cpu ORDER BY timestamp) AS place
    FROM points
), walked AS (
    SELECT *, value AS smoothed FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, n.value + pow(0.5, (n.timestamp - w.timestamp) / 3600) * (w.smoothed - n.value)
    FROM walked w JOIN numbered n ON n.series = w.series AND n.place = w.place + 1
)
SELECT name, source, cpu, timestamp, value, smoothed FROM walked
