-- uses: indexed
SELECT name, count(*) AS n_docs,
       count(*) FILTER (figures[1] <> figures[2] AND cut[1] = cut[2]) AS n_flattened,
       avg(abs(figures[3] - cut[3])) AS mean_loss
FROM indexed
WHERE placed
GROUP BY name
