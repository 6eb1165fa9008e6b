WITH observed AS (
    SELECT * FROM finite_cells
    QUALIFY max(i1) OVER (PARTITION BY matrix_id) <= max(i0) OVER (PARTITION BY matrix_id)
)
SELECT matrix_id, a.i1 AS j, b.i1 AS k, count(*) AS observations,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
FROM observed a JOIN observed b USING (matrix_id, i0)
WHERE a.i1 < b.i1
GROUP BY ALL
HAVING count(*) >= 2
