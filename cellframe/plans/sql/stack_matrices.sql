SELECT m AS n_rows, n AS n_cols,
       dense_rank() OVER (PARTITION BY m, n ORDER BY matrix_id) - 1 AS layer,
       i0, i1, matrix_id, v
FROM shaped_cells
