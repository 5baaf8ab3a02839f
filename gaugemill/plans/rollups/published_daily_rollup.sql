WITH ranked AS (
    SELECT name, year, month, day,
           row_number() OVER (
               PARTITION BY name, year, month, day, hour
               ORDER BY written_ts DESC, avg DESC NULLS LAST, max DESC NULLS LAST,
                        min DESC NULLS LAST
           ) = 1 AS kept,
           [try_cast(replace(text, ',', '') AS DOUBLE) FOR text IN [min, max, avg]] AS figures
    FROM hourly_published
)
SELECT name, year, month, day, count(*) FILTER (kept) AS n_hours,
       count(*) FILTER (NOT kept) AS n_dropped,
       min(figures[1]) FILTER (kept AND isfinite(figures[1])) AS min,
       max(figures[2]) FILTER (kept AND isfinite(figures[2])) AS max,
       avg(figures[3]) FILTER (kept AND isfinite(figures[3])) AS avg
FROM ranked
GROUP BY ALL
