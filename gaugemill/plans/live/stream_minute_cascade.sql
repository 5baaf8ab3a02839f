-- uses: streamed
WITH kept AS (
    SELECT *, avg(usage_average) OVER same_window AS window_avg
    FROM streamed
    WHERE finite
    WINDOW same_window AS (PARTITION BY name, arrival_window)
    QUALIFY count(*) OVER same_window >= 2
)
SELECT name, (arrival_us // 60000000 + 1) * 60000 AS minute_end,
       count(DISTINCT arrival_window) AS n_windows, count(*) AS n, max(usage_average) AS max,
       min(usage_average) AS min, avg(usage_average) AS avg, max(window_avg) AS peak_avg
FROM kept
GROUP BY ALL
