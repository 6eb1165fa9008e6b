SELECT matrix_id, 2::BIGINT AS ndim, 'float64' AS dtype, m AS n_rows, n AS n_cols, m * n AS size,
       count(*) AS cells, count(*) FILTER (NOT isfinite(v)) AS non_finite, count(*) = m * n AS dense
FROM shaped_cells
GROUP BY matrix_id, m, n
