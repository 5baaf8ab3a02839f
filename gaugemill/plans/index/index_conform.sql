-- uses: indexed
WITH checked AS (
    SELECT *, coalesce(
        json_type(doc) = 'OBJECT'
        AND ((doc ->> '$.name') IS NULL OR name IS NOT NULL)
        AND ((doc ->> '$.timestamp') IS NULL OR timestamp BETWEEN 0 AND 4102444799999)
        AND ((doc ->> '$.maxCPU') IS NULL OR cut[1] IS NOT NULL)
        AND ((doc ->> '$.minCPU') IS NULL OR cut[2] IS NOT NULL)
        AND ((doc ->> '$.avgCPU') IS NULL OR cut[3] IS NOT NULL),
        false
    ) AS conforms
    FROM indexed
)
SELECT doc_id, conforms, name, cut[1] AS maxCPU, cut[2] AS minCPU, cut[3] AS avgCPU,
       make_timestamp(timestamp * 1000) AS timestamp
FROM checked WHERE conforms
UNION ALL BY NAME
SELECT doc_id, conforms FROM checked WHERE NOT conforms
