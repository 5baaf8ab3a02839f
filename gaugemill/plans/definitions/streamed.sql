-- uses: received
-- The sharded stream's samples, with the conditions that jobs select them by.
SELECT *,
       coalesce(timestamp BETWEEN 0 AND 4102444799, false) AS dated,
       coalesce(isfinite(usage_average), false) AS finite,
       timestamp::HUGEINT * 1000000 - arrival_us AS ahead_us,
       timestamp >= 0 AND ahead_us <= 60000000 AS usable_time,
       ahead_us BETWEEN -900000000 AND 60000000 AS timely,
       (arrival_us // 5000000 + 1) * 5000 AS arrival_window
FROM received
WHERE origin = 'stream'
