SELECT matrix_id, i0, i1,
       if(min(v) OVER w = max(v) OVER w, 0, (v - avg(v) OVER w) / stddev_pop(v) OVER w) AS z
FROM finite_cells
WINDOW w AS (PARTITION BY matrix_id, i1)
