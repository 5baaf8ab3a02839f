-- uses: archived
SELECT name, hour_start, depth, if(depth >= 1, vcenter, NULL) AS vcenter,
       if(depth >= 2, dcname, NULL) AS dcname, if(depth >= 3, clustername, NULL) AS clustername,
       if(depth >= 4, esxhostname, NULL) AS esxhostname, count(*) AS n,
       min(usage_average) AS min, max(usage_average) AS max, avg(usage_average) AS avg
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM archived WHERE dated AND finite)
GROUP BY ALL
