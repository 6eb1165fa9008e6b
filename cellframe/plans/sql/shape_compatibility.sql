SELECT pair_id,
       CASE WHEN m IS NOT NULL THEN [m, n] END AS left_shape,
       CASE WHEN p IS NOT NULL THEN [p, q] END AS right_shape,
       CASE
           WHEN m + p > 0 AND (m = p OR 1 IN (m, p)) AND (n = q OR 1 IN (n, q))
           THEN [greatest(m, p), greatest(n, q)]
       END AS broadcast_shape,
       CASE WHEN n = p THEN [m, q] END AS product_shape,
       CASE WHEN n = q THEN [m + p, n] END AS axis0_shape,
       CASE WHEN m = p THEN [m, n + q] END AS axis1_shape,
       CASE WHEN m = p AND n = q THEN [2, m, n] END AS stack_shape
FROM pairs
