-- uses: streamed
-- Samples with a usable time, each with its shard's clock and its event-time window.
SELECT *,
       max(timestamp) OVER (
           PARTITION BY shard ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS shard_clock,
       (timestamp // 5 + 1) * 5 AS window_end
FROM streamed
WHERE usable_time
