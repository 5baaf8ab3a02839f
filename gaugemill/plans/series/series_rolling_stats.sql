-- uses: points
SELECT *, count(*) OVER span AS n, avg(value) OVER span AS rolling_avg,
       max(value) OVER span AS rolling_max,
       (value - lag(value) OVER series) / (timestamp - lag(timestamp) OVER series) AS rate
FROM points
WINDOW series AS (PARTITION BY name, source, cpu ORDER BY timestamp),
       span AS (series RANGE BETWEEN 10799 PRECEDING AND CURRENT ROW)
