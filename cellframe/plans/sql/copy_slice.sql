SELECT matrix_id, i0, i1, v FROM shaped_cells WHERE i0 < m - 1
UNION ALL
SELECT matrix_id, m - 1, i1, v FROM shaped_cells WHERE i0 = 0
