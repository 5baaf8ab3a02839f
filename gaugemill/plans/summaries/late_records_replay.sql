-- uses: clocked
SELECT name, max(usage_average) AS maxCPU,
       if(isnan(maxCPU), maxCPU, min(usage_average)) AS minCPU,
       avg(usage_average) AS avgCPU, window_end * 1000 AS timestamp,
       count(*) AS n, count(*) FILTER (shard_clock >= window_end) AS n_late,
       CASE WHEN n_late = 0 THEN 'kept' WHEN n - n_late >= 2 THEN 'corrected' ELSE 'added' END
           AS action
FROM clocked
GROUP BY name, window_end
HAVING count(*) >= 2
