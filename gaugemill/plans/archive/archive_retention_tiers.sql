-- uses: points
WITH tiered AS (
    SELECT *, CASE WHEN timestamp < epoch(TIMESTAMP '2021-10-29') THEN 'day'
                   WHEN timestamp < epoch(TIMESTAMP '2021-11-01') THEN 'hour'
                   ELSE 'raw' END AS tier,
           CASE tier WHEN 'day' THEN 86400 WHEN 'hour' THEN 3600 ELSE 1 END AS length
    FROM points
)
SELECT name, source, cpu, tier, timestamp // length * length AS bucket_start, count(*) AS n,
       min(value) AS min, max(value) AS max, avg(value) AS avg
FROM tiered
GROUP BY ALL
