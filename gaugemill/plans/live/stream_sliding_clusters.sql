-- uses: streamed
SELECT clustername, name, (timestamp // 60 + step) * 60000 AS window_end, count(*) AS n,
       max(usage_average) AS max, min(usage_average) AS min, avg(usage_average) AS avg
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM streamed WHERE finite AND timely)
GROUP BY ALL
HAVING n >= 2
