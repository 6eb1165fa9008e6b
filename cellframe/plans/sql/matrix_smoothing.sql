SELECT matrix_id, c.i0 + down AS i0, c.i1 + across AS i1, avg(v) AS smoothed, count(*) AS cells,
       bool_and(down != 0 OR across != 0) AS filled
FROM shaped_cells c, range(-1, 2) d (down), range(-1, 2) a (across)
WHERE isfinite(v) AND c.i0 + down BETWEEN 0 AND m - 1 AND c.i1 + across BETWEEN 0 AND n - 1
GROUP BY 1, 2, 3
