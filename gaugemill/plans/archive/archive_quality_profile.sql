-- uses: archived
SELECT host AS collector, year, month, day, count(*) AS n,
       count(*) FILTER (name IS NULL OR name = '') AS n_no_name,
       count(*) FILTER (
           vcenter IS NULL OR dcname IS NULL OR clustername IS NULL OR source IS NULL
       ) AS n_no_place,
       count(*) FILTER (usage_average IS NULL) AS n_no_value,
       count(*) FILTER (NOT isfinite(usage_average)) AS n_not_finite,
       count(*) FILTER (NOT dated) AS n_bad_time,
       count(*) - count(DISTINCT (
           name, timestamp, clustername, cpu, dcname, esxhostname, moid, source, vcenter
       )) AS n_repeats
FROM archived
GROUP BY ALL
