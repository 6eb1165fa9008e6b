SELECT matrix_id, '0:2' AS selector, i0, i1, v FROM cells WHERE i0 < 2
UNION ALL
SELECT matrix_id, '1:-1', i0 - 1, i1, v FROM shaped_cells WHERE i0 >= 1 AND i0 < m - 1
