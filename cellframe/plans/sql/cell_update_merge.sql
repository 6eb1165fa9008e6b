SELECT matrix_id, i0, i1, coalesce(u.v, c.v) AS v, update_id
FROM cells c FULL JOIN winning_updates u USING (matrix_id, i0, i1)
