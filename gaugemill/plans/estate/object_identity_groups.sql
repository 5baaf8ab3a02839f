-- uses: archived
WITH RECURSIVE aliases AS (
    SELECT vcenter, source, moid, count(*) AS n
    FROM archived
    WHERE vcenter IS NOT NULL AND source IS NOT NULL AND moid IS NOT NULL
    GROUP BY ALL
), reached AS (
    SELECT vcenter, source, source AS other FROM aliases
    UNION
    SELECT r.vcenter, r.source, b.source
    FROM reached r
    JOIN aliases a ON a.vcenter = r.vcenter AND a.source = r.other
    JOIN aliases b ON b.vcenter = a.vcenter AND b.moid = a.moid
), named AS (
    SELECT vcenter, source, min(other) AS object_source FROM reached GROUP BY ALL
)
SELECT vcenter, source, moid, object_source, count(*) OVER whole AS n_aliases,
       (sum(n) OVER whole)::BIGINT AS n_rows
FROM aliases JOIN named USING (vcenter, source)
WINDOW whole AS (PARTITION BY vcenter, object_source)
