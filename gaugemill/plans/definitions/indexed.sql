-- Index documents with the members that can be read. placed: it has a name and a usable time.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM index_documents
), members AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS timestamp,
           [CASE WHEN regexp_full_match(text, 'NaN|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                 THEN text::DOUBLE END
            FOR text IN json_extract_string(doc, ['$.maxCPU', '$.minCPU', '$.avgCPU'])] AS figures
    FROM parsed
)
SELECT *,
       [try_cast(trunc(figure) AS BIGINT) FOR figure IN figures] AS cut,
       name IS NOT NULL AND timestamp BETWEEN 0 AND 4102444799999 AS placed
FROM members
