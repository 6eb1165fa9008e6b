SELECT matrix_id, cells.i1 AS i0, cells.i0 AS i1, v FROM cells
