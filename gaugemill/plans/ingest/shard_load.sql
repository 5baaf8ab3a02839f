WITH counted AS (
    SELECT *, epoch_us(arrival_ts) // 60000000 * 60 AS minute_start,
           count(*) OVER (PARTITION BY shard, epoch_us(arrival_ts) // 1000000) AS in_second,
           count(*) OVER (PARTITION BY shard, minute_start, partition_key) AS of_key
    FROM stream_records
)
SELECT shard, minute_start, count(*) AS n, sum(strlen(payload))::BIGINT AS bytes,
       max(in_second) AS peak_per_second,
       first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
       max(of_key) AS top_key_n,
       count(*) / sum(count(*)) OVER (PARTITION BY minute_start) AS share
FROM counted
GROUP BY shard, minute_start
