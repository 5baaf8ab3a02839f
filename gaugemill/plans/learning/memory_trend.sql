-- uses: archived
WITH recent AS (
    SELECT name, source, (timestamp - epoch(TIMESTAMP '2021-11-02')) / 86400 AS days,
           max(usage_average) AS value
    FROM archived
    WHERE finite AND name IN ('host_mem', 'guest_mem') AND source IS NOT NULL
      AND days >= -30 AND days < 0
    GROUP BY ALL
)
SELECT name, source, count(*) AS n_points, regr_slope(value, days) AS slope,
       regr_intercept(value, days) AS level,
       CASE WHEN level >= 90 THEN 0 WHEN slope > 0.01 THEN (90 - level) / slope END AS days_left
FROM recent
GROUP BY name, source
HAVING n_points >= 24
