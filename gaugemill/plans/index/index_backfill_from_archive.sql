-- uses: archived
SELECT name, max(usage_average) AS maxCPU,
       if(isnan(maxCPU), maxCPU, min(usage_average)) AS minCPU,
       avg(usage_average) AS avgCPU, (timestamp // 5 + 1) * 5000 AS timestamp
FROM archived
WHERE dated
GROUP BY 1, 5
HAVING count(*) >= 2
