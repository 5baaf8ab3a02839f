-- uses: streamed
WITH starts AS (
    SELECT shard, max(seq) FILTER (arrival_ts < TIMESTAMPTZ '2021-11-01 23:08:08+00') AS start_seq
    FROM stream_records
    GROUP BY shard
), figures AS (
    SELECT name, arrival_window AS timestamp, count(*) FILTER (was_read) AS n_read,
           if(n_read >= 2, max(usage_average) FILTER (was_read), NULL) AS maxCPU,
           if(NOT isnan(maxCPU), min(usage_average) FILTER (was_read), maxCPU) AS minCPU,
           if(n_read >= 2, avg(usage_average) FILTER (was_read), NULL) AS avgCPU,
           max(usage_average) AS expected_max,
           if(isnan(expected_max), expected_max, min(usage_average)) AS expected_min,
           avg(usage_average) AS expected_avg
    FROM (SELECT *, coalesce(seq > start_seq, true) AS was_read FROM streamed JOIN starts USING (shard))
    GROUP BY name, arrival_window
    HAVING count(*) >= 2
)
SELECT name, timestamp,
       CASE WHEN n_read < 2 THEN 'missing'
            WHEN list_bool_and([
                p[1] IS NOT DISTINCT FROM p[2]
                OR coalesce(abs(p[1] - p[2]) / greatest(abs(p[1]), abs(p[2]), 1) <= 1e-9, false)
                FOR p IN [[maxCPU, expected_max], [minCPU, expected_min], [avgCPU, expected_avg]]
            ]) THEN 'same'
            ELSE 'different' END AS status,
       * EXCLUDE (name, timestamp, n_read)
FROM figures
