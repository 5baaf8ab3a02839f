WITH RECURSIVE records AS (
    SELECT shard_id, seq, partition_key, payload
    FROM reshard_records
    QUALIFY row_number() OVER (
        PARTITION BY shard_id, seq ORDER BY fetched_ts, partition_key, payload) = 1
), positions AS (
    SELECT shard_id AS parent_id, max(seq) AS last_seq FROM records GROUP BY shard_id
), ancestry(shard_id, ancestor) AS (
    SELECT shard_id, parent_id FROM shard_lineage
    UNION
    SELECT a.shard_id, l.parent_id FROM ancestry a JOIN shard_lineage l ON a.ancestor = l.shard_id
), stuck AS (
    SELECT shard_id FROM shard_lineage LEFT JOIN positions USING (parent_id)
    WHERE NOT (parent_empty OR coalesce(last_seq >= closing_seq, false))
    UNION
    SELECT shard_id FROM ancestry WHERE shard_id = ancestor
), waiting AS (
    SELECT shard_id FROM stuck
    UNION
    SELECT shard_id FROM ancestry WHERE ancestor IN (FROM stuck)
), descent(shard_id, ancestor, steps) AS (
    SELECT shard_id, parent_id, 1 FROM shard_lineage WHERE shard_id NOT IN (FROM waiting)
    UNION
    SELECT d.shard_id, l.parent_id, d.steps + 1
    FROM descent d JOIN shard_lineage l ON d.ancestor = l.shard_id
), placed AS (
    SELECT records.*, if(shard_id IN (FROM waiting), NULL, coalesce(steps, 0)) AS generation
    FROM records
    LEFT JOIN (SELECT shard_id, max(steps) AS steps FROM descent GROUP BY shard_id) USING (shard_id)
)
SELECT *, CASE WHEN generation IS NOT NULL THEN row_number() OVER (
    PARTITION BY partition_key ORDER BY generation NULLS LAST, shard_id, seq) END AS position
FROM placed
