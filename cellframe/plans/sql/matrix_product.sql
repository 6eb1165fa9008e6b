SELECT pair_id, a.i0, b.i1, sum(a.v * b.v) AS v
FROM pairs
JOIN cells a ON a.matrix_id = left_id
JOIN cells b ON b.matrix_id = right_id AND b.i0 = a.i1
WHERE n = p
GROUP BY ALL
