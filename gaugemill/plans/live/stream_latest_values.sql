-- uses: streamed
SELECT name, source, cpu, seq, timestamp, usage_average, esxhostname
FROM streamed
WHERE finite AND usable_time AND name IS NOT NULL AND source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, source, cpu ORDER BY timestamp DESC, seq DESC) = 1
