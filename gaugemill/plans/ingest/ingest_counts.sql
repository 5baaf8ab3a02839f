-- uses: streamed
SELECT s.seq IS NOT NULL AS valid, name, count(*) AS n, count(usage_average) AS n_values,
       sum(strlen(payload))::BIGINT AS bytes, max(epoch_us(arrival_ts)) // 1000 AS last_arrival_ms
FROM stream_records r LEFT JOIN streamed s ON s.seq = r.seq
GROUP BY ALL
