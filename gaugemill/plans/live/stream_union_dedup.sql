-- uses: received
SELECT DISTINCT name, source, cpu, timestamp, usage_average
FROM received
WHERE name IS NOT NULL AND source IS NOT NULL AND isfinite(usage_average)
  AND timestamp::HUGEINT * 1000000 - arrival_us BETWEEN -900000000 AND 60000000
