-- uses: archived
WITH loads AS (
    SELECT name, source, timestamp, max(usage_average) AS value
    FROM archived
    WHERE dated AND finite AND name IN ('guest_cpu', 'guest_mem') AND source IS NOT NULL
      AND coalesce(cpu, 'total') = 'total'
    GROUP BY ALL
), sorted AS (
    SELECT source, list(value ORDER BY value) FILTER (name = 'guest_cpu') AS cpu,
           list(value ORDER BY value) FILTER (name = 'guest_mem') AS mem
    FROM loads GROUP BY source
)
SELECT source, coalesce(len(cpu), 0) AS n_cpu, coalesce(len(mem), 0) AS n_mem,
       cpu[(n_cpu * 50 + 99) // 100] AS cpu_p50, cpu[(n_cpu * 95 + 99) // 100] AS cpu_p95,
       mem[(n_mem * 95 + 99) // 100] AS mem_p95,
       CASE WHEN cpu_p95 >= 90 OR mem_p95 >= 90 THEN 'starved' WHEN n_cpu < 24 THEN 'unknown'
            WHEN cpu_p95 < 10 THEN 'idle' ELSE 'fit' END AS verdict
FROM sorted
