-- uses: points
WITH RECURSIVE passes AS (
    SELECT name, source, cpu, count(*) AS n_points, list(value) AS kept, 0 AS rounds
    FROM points GROUP BY name, source, cpu
    UNION ALL
    SELECT name, source, cpu, n_points, within, rounds + 1
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - mean) <= reach] AS within
        FROM (
            SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach FROM passes
        )
    )
    WHERE len(within) < len(kept)
)
SELECT name, source, cpu, n_points, len(kept) AS n_kept, rounds, list_avg(kept) AS mean,
       list_stddev_pop(kept) AS stddev
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY name, source, cpu)
