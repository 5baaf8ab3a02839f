-- uses: streamed
SELECT name, arrival_window AS timestamp, count(*) AS n,
       first(seq ORDER BY arrival_us, seq) AS first_seq,
       first(usage_average ORDER BY arrival_us, seq) AS first_value
FROM streamed
GROUP BY name, arrival_window
HAVING n >= 2
