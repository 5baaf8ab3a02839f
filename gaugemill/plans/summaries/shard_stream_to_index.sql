-- uses: streamed
SELECT name, max(usage_average) AS maxCPU,
       if(isnan(maxCPU), maxCPU, min(usage_average)) AS minCPU,
       avg(usage_average) AS avgCPU, arrival_window AS timestamp
FROM streamed
GROUP BY name, arrival_window
HAVING count(*) >= 2
