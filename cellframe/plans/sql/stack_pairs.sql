WITH layers AS (
    SELECT pair_id, unnest([0, 1])::BIGINT AS layer, unnest([left_id, right_id]) AS matrix_id
    FROM pairs
    WHERE m = p AND n = q
)
SELECT pair_id, layer AS i0, cells.i0 AS i1, cells.i1 AS i2, v
FROM layers JOIN cells USING (matrix_id)
