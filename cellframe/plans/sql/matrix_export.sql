SELECT matrix_id, i0, list(v ORDER BY i1) AS row_values
FROM (SELECT *, unnest(range(n)) AS i1 FROM (SELECT DISTINCT matrix_id, i0, n FROM shaped_cells))
LEFT JOIN cells USING (matrix_id, i0, i1)
GROUP BY ALL
