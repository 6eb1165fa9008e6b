SELECT matrix_id, i0, i1, v <= 20 AS at_most, v > 20 AND NOT isnan(v) AS above, v = 20 AS equal
FROM cells
