-- uses: indexed
SELECT doc_id, index_name, name, figures[1] AS maxCPU, figures[2] AS minCPU, figures[3] AS avgCPU,
       timestamp
FROM indexed
