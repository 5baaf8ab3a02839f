-- uses: host_loads
WITH hosts AS (
    SELECT source, hour_start, avg(usage_average) AS mean FROM host_loads GROUP BY ALL
), sized AS (
    SELECT hour_start, mean, clustername, if(cores >= 1, cores, NULL) AS size
    FROM hosts LEFT JOIN host_inventory
      ON esxhostname = source AND epoch_us(seen_ts) <= hour_start * 1000000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, hour_start ORDER BY seen_ts DESC, entry_id DESC
    )
)
SELECT clustername, hour_start, count(*) AS n_hosts, count(*) - count(size) AS n_unsized,
       sum(size)::BIGINT AS cores, sum(size * mean / 100) AS used_cores,
       100 * used_cores / cores AS usage
FROM sized
GROUP BY clustername, hour_start
