SELECT (start + flat)::BIGINT AS pos, matrix_id, flat, v
FROM shaped_cells
JOIN (SELECT matrix_id, sum(m * n) OVER (ORDER BY matrix_id) - m * n AS start FROM shapes)
USING (matrix_id)
