WITH positions AS (
    SELECT *, flat // greatest(n, q) AS r, flat % greatest(n, q) AS c
    FROM (
        SELECT *, unnest(range(greatest(m, p) * greatest(n, q))) AS flat
        FROM pairs
        WHERE (m = p OR 1 IN (m, p)) AND (n = q OR 1 IN (n, q))
    )
)
SELECT pair_id, r AS i0, c AS i1,
       a.v + b.v AS added, a.v - b.v AS subtracted, a.v * b.v AS multiplied
FROM positions
JOIN cells a ON a.matrix_id = left_id AND a.i0 = r % m AND a.i1 = c % n
JOIN cells b ON b.matrix_id = right_id AND b.i0 = r % p AND b.i1 = c % q
