SELECT event_type AS name, max(value) AS maxCPU, if(isnan(maxCPU), maxCPU, min(value)) AS minCPU,
       avg(value) AS avgCPU, epoch_ms(date_trunc('hour', ts)) + 3600000 AS timestamp
FROM events
WHERE ts IS NOT NULL
GROUP BY 1, 5
HAVING count(*) >= 2
