-- uses: archived
WITH hours AS (
    SELECT source, hour_start,
           avg(usage_average) FILTER (name = 'host_cpu' AND cpu = 'total') AS cpu_avg,
           avg(usage_average) FILTER (name = 'host_mem') AS mem_avg
    FROM archived
    WHERE dated AND finite AND source IS NOT NULL
    GROUP BY ALL
    HAVING cpu_avg IS NOT NULL AND mem_avg IS NOT NULL
), models AS (
    SELECT source, avg(cpu_avg) AS cpu_mean, avg(mem_avg) AS mem_mean, var_pop(cpu_avg) + 1 AS a,
           var_pop(mem_avg) + 1 AS b, covar_pop(cpu_avg, mem_avg) AS c
    FROM hours
    WHERE hour_start < epoch(TIMESTAMP '2021-11-01')
    GROUP BY source
    HAVING count(*) >= 48
), offsets AS (
    SELECT *, cpu_avg - cpu_mean AS x, mem_avg - mem_mean AS y
    FROM hours JOIN models USING (source)
    WHERE hour_start >= epoch(TIMESTAMP '2021-11-01')
)
SELECT source, hour_start, cpu_avg, mem_avg,
       (b * x * x - 2 * c * x * y + a * y * y) / (a * b - c * c) AS score, score > 9.21 AS unusual
FROM offsets
