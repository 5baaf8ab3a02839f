-- uses: received
SELECT name, max(usage_average) AS maxCPU,
       if(isnan(maxCPU), maxCPU, min(usage_average)) AS minCPU,
       avg(usage_average) AS avgCPU, (arrival_us // 10000000 + 1) * 10000 AS timestamp
FROM received
WHERE origin = 'lines'
GROUP BY 1, 5
HAVING count(*) >= 2
