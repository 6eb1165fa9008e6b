SELECT matrix_id, i0, i1, if(abs(x - trunc(x)) = 0.5, 2 * round(x / 2), round(x)) / 100 AS rounded
FROM (SELECT *, v * 100 AS x FROM cells)
