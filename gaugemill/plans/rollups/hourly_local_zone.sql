-- uses: archived
WITH zoned AS (
    SELECT name, usage_average,
           date_trunc('hour', timezone('Europe/Madrid', timezone('UTC', moment))) AS local
    FROM archived WHERE dated
)
SELECT name, strftime(local, '%Y-%m-%d %H:00:00') AS hour_label,
       year(local)::INT AS year, month(local)::INT AS month, day(local)::INT AS day,
       hour(local)::INT AS hour, count(*) AS n,
       min(usage_average) AS min, max(usage_average) AS max, avg(usage_average) AS avg
FROM zoned
GROUP BY name, local
