-- uses: host_loads
WITH days AS (
    SELECT clustername, moment::DATE AS day, source, count(*) AS n,
           list(usage_average ORDER BY usage_average)[(n * 95 + 99) // 100] AS p95,
           max(usage_average) AS max
    FROM host_loads GROUP BY 1, 2, 3
)
SELECT clustername, day,
       (row_number() OVER (PARTITION BY clustername, day ORDER BY p95 DESC, source))::INT AS rank,
       source, n, p95, max
FROM days
QUALIFY rank <= 5
