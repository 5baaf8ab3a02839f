-- uses: archived
-- The highest value per series and second.
SELECT name, source, cpu, timestamp, max(usage_average) AS value
FROM archived
WHERE dated AND finite AND name IS NOT NULL AND source IS NOT NULL
GROUP BY ALL
