-- uses: archived
WITH bands AS (
    SELECT clustername, name, hour(moment)::INT AS hour_of_day,
           greatest(0, least(90, floor(usage_average / 10) * 10))::INT AS band, count(*) AS n
    FROM archived
    WHERE dated AND finite AND coalesce(cpu, 'total') = 'total'
      AND name IN ('host_cpu', 'host_mem', 'guest_cpu', 'guest_mem')
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY clustername, name, hour_of_day) AS share FROM bands
