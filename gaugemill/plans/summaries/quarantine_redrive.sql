-- uses: judged
WITH sent AS (
    SELECT seq, doc, reason AS fault, epoch_us(arrival_ts) // 1000000 + 60 AS latest,
           try_cast(doc ->> '$.timestamp' AS BIGINT) AS sent_time,
           if(sent_time > 4102444799, sent_time // 1000, sent_time) AS mended_time,
           coalesce(member_fault IS NULL AND json_type(doc) = 'OBJECT'
                    AND mended_time BETWEEN 0 AND latest, false) AS recovered
    FROM judged
    WHERE origin = 'stream'
)
SELECT seq, if(fault IS NULL, 'bad_time', 'invalid') AS reason, recovered,
       if(recovered, doc ->> '$.name', NULL) AS name,
       if(recovered, mended_time, NULL) AS timestamp,
       if(recovered, try_cast(doc ->> '$.fields.usage_average' AS DOUBLE), NULL) AS usage_average
FROM sent
WHERE fault IS NOT NULL OR NOT coalesce(sent_time BETWEEN 0 AND latest, false)
