WITH vectors AS (
    SELECT matrix_id, if(n <= m, 'columns', 'rows') AS side,
           if(n <= m, i1, i0) AS vector, if(n <= m, i0, i1) AS place, v
    FROM shaped_cells
)
SELECT matrix_id, a.vector AS j, b.vector AS k, side, sum(a.v * b.v) AS v
FROM vectors a JOIN vectors b USING (matrix_id, side, place)
WHERE a.vector <= b.vector
GROUP BY ALL
