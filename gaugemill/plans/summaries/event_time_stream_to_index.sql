-- uses: clocked
SELECT name, max(usage_average) AS maxCPU,
       if(isnan(maxCPU), maxCPU, min(usage_average)) AS minCPU,
       avg(usage_average) AS avgCPU, window_end * 1000 AS timestamp
FROM clocked
WHERE shard_clock IS NULL OR shard_clock < window_end
GROUP BY name, window_end
HAVING count(*) >= 2
