-- uses: judged
SELECT shard, start_seq, max(seq) AS last_seq,
       count(*) FILTER (seq <= start_seq) AS n_skipped,
       count(*) - n_skipped AS n_read,
       count(reason) FILTER (coalesce(seq > start_seq, true)) AS n_rejected
FROM (
    SELECT *, max(seq) FILTER (arrival_ts < TIMESTAMPTZ '2021-11-01 23:05:00+00')
              OVER (PARTITION BY shard) AS start_seq
    FROM judged
    WHERE origin = 'stream'
)
GROUP BY shard, start_seq
