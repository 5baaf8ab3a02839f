-- uses: streamed
WITH owned AS (
    SELECT entry_id, team, name, arrival_us, usage_average
    FROM streamed s LEFT JOIN host_inventory i
      ON i.esxhostname = s.esxhostname AND epoch_us(seen_ts) <= arrival_us
    WHERE finite
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seen_ts DESC, entry_id DESC) = 1
)
SELECT entry_id IS NOT NULL AS known, team, name, arrival_us // 60000000 * 60 AS minute_start,
       count(*) AS n, avg(usage_average) AS avg, max(usage_average) AS max
FROM owned
GROUP BY ALL
