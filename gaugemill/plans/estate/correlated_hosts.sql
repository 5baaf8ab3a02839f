-- uses: host_loads
WITH hosts AS (
    SELECT clustername, source, hour_start, avg(usage_average) AS mean
    FROM host_loads WHERE clustername IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT clustername, a.source, b.source AS peer, count(*) AS n_hours,
           corr(a.mean, b.mean) AS correlation
    FROM hosts a JOIN hosts b USING (clustername, hour_start)
    WHERE a.source <> b.source
    GROUP BY ALL
    HAVING n_hours >= 24 AND max(a.mean) - min(a.mean) > 1e-6 AND max(b.mean) - min(b.mean) > 1e-6
)
SELECT clustername, source,
       (row_number() OVER (
           PARTITION BY clustername, source ORDER BY round(correlation, 9) DESC, peer
       ))::INT AS rank,
       peer, n_hours, correlation
FROM pairs
QUALIFY rank <= 3
