-- uses: streamed, streamed_fields
SELECT name, field, arrival_window AS timestamp, count(*) AS n_values, max(value) AS max,
       if(isnan(max(value)), max(value), min(value)) AS min, avg(value) AS avg
FROM streamed_fields
WHERE seq IN (
    SELECT seq FROM streamed QUALIFY count(*) OVER (PARTITION BY name, arrival_window) >= 2
)
GROUP BY ALL
