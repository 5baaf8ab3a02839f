-- uses: streamed
WITH windows AS (
    SELECT name, arrival_window, count(*) AS size, count(usage_average) AS n_values
    FROM streamed GROUP BY ALL
)
SELECT name, sum(size)::BIGINT AS n,
       count(*) FILTER (size >= 2) AS n_published,
       count(*) FILTER (size = 1) AS n_suppressed,
       count(*) FILTER (size >= 2 AND n_values = 0) AS n_valueless,
       max(size) AS largest,
       first(arrival_window ORDER BY size DESC, arrival_window) AS largest_end
FROM windows
GROUP BY name
