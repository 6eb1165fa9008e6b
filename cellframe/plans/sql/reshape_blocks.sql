SELECT matrix_id, flat // 6 AS i0, flat % 6 // 2 AS i1, flat % 2 AS i2, v
FROM shaped_cells
WHERE m * n % 6 = 0
