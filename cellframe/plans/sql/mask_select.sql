SELECT matrix_id, row_number() OVER (PARTITION BY matrix_id ORDER BY i0, i1) - 1 AS pos, v
FROM cells
WHERE v > 3 AND NOT isnan(v)
