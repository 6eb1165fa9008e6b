WITH positions AS (
    SELECT matrix_id, 'fixed' AS target, 4 AS width, m * n AS size, unnest(range(20)) AS f
    FROM shapes
    UNION ALL
    SELECT matrix_id, 'grown', n + 1, m * n, unnest(range((m + 2) * (n + 1))) FROM shapes
)
SELECT c.matrix_id, target, f // width AS i0, f % width AS i1, v
FROM positions p JOIN shaped_cells c ON c.matrix_id = p.matrix_id AND flat = f % size
