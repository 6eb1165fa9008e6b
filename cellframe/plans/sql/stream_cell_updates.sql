SELECT matrix_id, i0, i1, c.v AS old_v, u.v, update_id
FROM winning_updates u LEFT JOIN cells c USING (matrix_id, i0, i1)
