-- uses: clocked
SELECT seq, shard, name, timestamp, window_end, shard_clock
FROM clocked
WHERE shard_clock >= window_end
