-- uses: clocked
SELECT partition_key, count(*) AS n, allowed_delay,
       count(*) FILTER (shard_clock - allowed_delay >= window_end) AS n_late,
       n_late / n AS late_share
FROM (SELECT *, unnest([0, 5, 30, 60, 300, 900, 3600]) AS allowed_delay FROM clocked)
GROUP BY partition_key, allowed_delay
