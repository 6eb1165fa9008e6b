SELECT label, j, count(*) AS n, min(v) AS lo, max(v) AS hi
FROM (
    SELECT label, generate_subscripts(embedding, 1) - 1 AS j, unnest(embedding)::DOUBLE * 10 AS v
    FROM embeddings
)
WHERE v > 3 AND NOT isnan(v)
GROUP BY ALL
