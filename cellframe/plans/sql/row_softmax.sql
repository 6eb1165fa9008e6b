SELECT matrix_id, i0, i1, raised / sum(raised) OVER (PARTITION BY matrix_id, i0) AS weight
FROM (SELECT *, exp(v - max(v) OVER (PARTITION BY matrix_id, i0)) AS raised FROM finite_cells)
