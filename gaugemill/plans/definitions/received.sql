-- uses: judged
-- The valid records of both feeds, as samples.
SELECT origin, seq, shard, partition_key, doc,
       epoch_us(arrival_ts) AS arrival_us,
       doc ->> '$.name' AS name,
       try_cast(doc ->> '$.timestamp' AS BIGINT) AS timestamp,
       try_cast(doc ->> '$.fields.usage_average' AS DOUBLE) AS usage_average,
       doc ->> '$.tags.clustername' AS clustername, doc ->> '$.tags.cpu' AS cpu,
       doc ->> '$.tags.dcname' AS dcname, doc ->> '$.tags.esxhostname' AS esxhostname,
       doc ->> '$.tags.host' AS host, doc ->> '$.tags.moid' AS moid,
       doc ->> '$.tags.source' AS source, doc ->> '$.tags.vcenter' AS vcenter
FROM judged
WHERE reason IS NULL
