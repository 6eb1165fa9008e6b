WITH pieces AS (SELECT DISTINCT matrix_id, i0, i1 // 1000 * 1000 AS start, n FROM shaped_cells)
SELECT matrix_id, i0, start, list(v ORDER BY i1) AS row_values
FROM (SELECT *, unnest(range(start, least(start + 1000, n))) AS i1 FROM pieces)
LEFT JOIN cells USING (matrix_id, i0, i1)
GROUP BY ALL
