-- uses: archived
SELECT year, month, day, hour, count(*) AS n, count(usage_average) AS n_values,
       count(DISTINCT name) AS n_names, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) FILTER (
           strftime(moment, '%Y/%m/%d/%H') <> concat_ws('/', year, month, day, hour)
       ) AS n_misfiled
FROM archived
GROUP BY ALL
