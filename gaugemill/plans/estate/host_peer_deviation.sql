-- uses: host_loads
WITH hosts AS (
    SELECT clustername, source, hour_start, avg(usage_average) AS avg
    FROM host_loads WHERE clustername IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER peers AS n_hosts, median(avg) OVER peers AS cluster_median,
       n_hosts >= 3 AND round(abs(avg - cluster_median), 6) > 20 AS outlier
FROM hosts
WINDOW peers AS (PARTITION BY clustername, hour_start)
