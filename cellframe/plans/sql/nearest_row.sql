WITH complete_rows AS (
    SELECT matrix_id, i0, list(v ORDER BY i1) AS point
    FROM shaped_cells
    WHERE isfinite(v)
    GROUP BY matrix_id, i0, n
    HAVING count(*) = n
),
usable_pairs AS MATERIALIZED (SELECT * FROM pairs WHERE left_id <> right_id AND n = q),
distances AS (
    SELECT pair_id, a.i0, b.i0 AS other, list_distance(a.point, b.point) AS apart
    FROM usable_pairs
    JOIN complete_rows a ON a.matrix_id = left_id
    JOIN complete_rows b ON b.matrix_id = right_id
    QUALIFY apart <= min(apart) OVER (PARTITION BY pair_id, a.i0) * 1.000000001
)
SELECT pair_id, i0, min(other) AS nearest, min(apart) AS distance FROM distances GROUP BY ALL
