-- uses: archived
SELECT name, hour_start, count(*) AS n, count(*) FILTER (finite) AS n_values,
       min(usage_average) FILTER (finite) AS min, max(usage_average) FILTER (finite) AS max,
       avg(usage_average) FILTER (finite) AS avg,
       count(DISTINCT (year, month, day))::INT AS n_runs
FROM archived
WHERE dated
GROUP BY ALL
