SELECT seq, shard, epoch_us(arrival_ts) // 1000 AS arrival_ms, payload
FROM stream_records
QUALIFY coalesce(
    seq > max(seq) FILTER (arrival_ts < TIMESTAMPTZ '2021-11-01 23:05:00+00')
          OVER (PARTITION BY shard),
    true
)
