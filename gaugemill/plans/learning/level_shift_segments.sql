-- uses: points
WITH RECURSIVE memory AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY name, source, cpu) AS series
    FROM points WHERE name IN ('host_mem', 'guest_mem')
), segments AS (
    SELECT series, min(timestamp) AS start_ts, max(timestamp) AS end_ts FROM memory GROUP BY series
    UNION ALL
    SELECT series, unnest([start_ts, next_ts]), unnest([timestamp, end_ts])
    FROM (
        SELECT * FROM (
            SELECT series, start_ts, end_ts, timestamp, min(timestamp) OVER later AS next_ts,
                   least(count(*) OVER so_far, count(*) OVER later) AS shorter_side,
                   abs(avg(value) OVER so_far - avg(value) OVER later) AS shift,
                   count(*) OVER so_far * var_pop(value) OVER so_far
                       + count(*) OVER later * var_pop(value) OVER later AS squares
            FROM segments JOIN memory USING (series)
            WHERE timestamp BETWEEN start_ts AND end_ts
            WINDOW so_far AS (PARTITION BY series, start_ts ORDER BY timestamp),
                   later AS (so_far ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        )
        WHERE shorter_side >= 24
        QUALIFY 1 = row_number() OVER (
            PARTITION BY series, start_ts ORDER BY round(squares, 6), timestamp
        )
    )
    WHERE round(shift, 6) >= 10
), placed AS (
    SELECT name, source, cpu, timestamp, value, max(start_ts) AS start_ts
    FROM memory JOIN segments USING (series)
    WHERE timestamp BETWEEN segments.start_ts AND end_ts
    GROUP BY ALL
)
SELECT name, source, cpu, start_ts, max(timestamp) AS end_ts, count(*) AS n_points,
       avg(value) AS mean
FROM placed
GROUP BY ALL
