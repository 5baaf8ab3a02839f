-- uses: archived
WITH classified AS (
    SELECT host,
           CASE WHEN timestamp IS NULL THEN 'missing' WHEN dated THEN 'seconds'
                WHEN timestamp BETWEEN 4102444800 AND 4102444799999 THEN 'millis'
                ELSE 'unusable' END AS unit,
           CASE unit WHEN 'seconds' THEN timestamp WHEN 'millis' THEN timestamp // 1000 END AS fixed
    FROM archived
)
SELECT host AS collector, unit, make_timestamp(fixed * 1000000)::DATE AS day, count(*) AS n,
       min(fixed) AS first_ts, max(fixed) AS last_ts
FROM classified
GROUP BY ALL
