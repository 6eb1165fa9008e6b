WITH fitting AS (
    SELECT *, 0::BIGINT AS axis FROM pairs WHERE n = q
    UNION ALL
    SELECT *, 1 FROM pairs WHERE m = p
)
SELECT pair_id, axis, i0, i1, v FROM fitting JOIN cells ON matrix_id = left_id
UNION ALL
SELECT pair_id, axis, i0 + m * (1 - axis), i1 + n * axis, v
FROM fitting JOIN cells ON matrix_id = right_id
