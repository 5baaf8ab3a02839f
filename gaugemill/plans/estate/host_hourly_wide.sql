-- uses: archived
SELECT esxhostname, hour_start,
       avg(usage_average) FILTER (finite AND name = 'host_cpu' AND cpu = 'total') AS cpu_avg,
       avg(usage_average) FILTER (finite AND name = 'host_mem') AS mem_avg,
       avg(usage_average) FILTER (finite AND name = 'host_net') AS net_avg,
       avg(usage_average) FILTER (finite AND name = 'host_disk') AS disk_avg,
       max(usage_average) FILTER (finite AND name = 'host_cpu' AND cpu <> 'total') AS core_max,
       count(DISTINCT source) FILTER (source <> esxhostname) AS n_guests
FROM archived
WHERE dated AND esxhostname IS NOT NULL
GROUP BY ALL
