WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached(vec_id, lowest) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.other, reached.lowest
    FROM reached JOIN links USING (vec_id)
    WHERE reached.lowest < links.other
),
components AS (SELECT vec_id, min(lowest) AS component_id FROM reached GROUP BY vec_id),
degrees AS (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN degrees USING (vec_id)
