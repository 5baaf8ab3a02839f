-- uses: archived
WITH hours AS (
    SELECT clustername, name, hour_start, avg(usage_average) AS avg
    FROM archived WHERE dated AND finite GROUP BY ALL
)
SELECT h.*, p.avg AS previous_avg, CASE WHEN abs(p.avg) > 1e-6 THEN h.avg / p.avg END AS ratio
FROM hours h LEFT JOIN hours p
  ON p.clustername IS NOT DISTINCT FROM h.clustername AND p.name IS NOT DISTINCT FROM h.name
     AND p.hour_start = h.hour_start - 86400
