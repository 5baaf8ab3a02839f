-- uses: streamed
SELECT name, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:00:00') AS hour_label,
       count(*) AS n, count(*) FILTER (finite) AS n_values,
       min(usage_average) FILTER (finite) AS min, max(usage_average) FILTER (finite) AS max,
       avg(usage_average) FILTER (finite) AS avg
FROM streamed
WHERE dated
GROUP BY ALL
