-- uses: points
WITH holds AS (
    SELECT *, least(
        timestamp + 3600, lead(timestamp) OVER (PARTITION BY name, source, cpu ORDER BY timestamp)
    ) AS until
    FROM points
), pieces AS (
    SELECT *, least(until, (epoch_day + 1) * 86400) - greatest(timestamp, epoch_day * 86400) AS held
    FROM (SELECT *, timestamp // 86400 + unnest([0, 1]) AS epoch_day FROM holds)
)
SELECT name, source, cpu, DATE '1970-01-01' + epoch_day::INT AS day,
       sum(held)::BIGINT AS covered_seconds, sum(value * held) / sum(held) AS weighted_avg
FROM pieces
WHERE held > 0
GROUP BY ALL
