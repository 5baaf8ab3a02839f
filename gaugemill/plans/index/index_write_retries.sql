WITH answers AS (
    SELECT doc_id, attempt::INT AS attempt, coalesce(max(status), 201) AS status
    FROM (SELECT doc_id, unnest(range(1, 6)) AS attempt FROM index_documents)
    LEFT JOIN index_refusals USING (doc_id, attempt)
    GROUP BY ALL
)
SELECT doc_id,
       CASE status WHEN 201 THEN 'stored' WHEN 429 THEN 'exhausted' ELSE 'failed' END AS outcome,
       attempt AS attempts, status AS last_status
FROM answers
WHERE status <> 429 OR attempt = 5
QUALIFY attempt = min(attempt) OVER (PARTITION BY doc_id)
