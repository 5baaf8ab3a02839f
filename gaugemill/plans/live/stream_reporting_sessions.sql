-- uses: streamed
WITH spaced AS (
    SELECT source, arrival_us,
           arrival_us - lag(arrival_us) OVER (PARTITION BY source ORDER BY arrival_us) AS silence
    FROM streamed WHERE source IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 600000000) OVER (PARTITION BY source ORDER BY arrival_us)
              AS session
    FROM spaced
)
SELECT source, min(arrival_us) // 1000 AS start_ms, max(arrival_us) // 1000 AS end_ms,
       count(*) AS n,
       (SELECT max(epoch_us(arrival_ts)) FROM stream_records) > max(arrival_us) + 600000000
           AS went_silent
FROM numbered
GROUP BY source, session
