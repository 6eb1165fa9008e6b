WITH positions AS (
    SELECT matrix_id, 'fixed' AS target, 4 AS width, m * n AS size, unnest(range(16)) AS flat
    FROM shapes
    UNION ALL
    SELECT matrix_id, 'grown', n + 1, m * n, unnest(range((m + 2) * (n + 1))) FROM shapes
)
SELECT matrix_id, target, flat // width AS i0, flat % width AS i1, coalesce(c.v, 0) AS v
FROM positions LEFT JOIN shaped_cells c USING (matrix_id, flat)
WHERE flat >= size OR c.v IS NOT NULL
