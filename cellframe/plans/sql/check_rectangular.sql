SELECT DISTINCT polygon_id, t, len(vertices) AS n_rows, CASE
    WHEN vertices IS NULL THEN 'missing'
    WHEN len(list_filter(vertices, lambda p: p IS NULL OR len(p) <> len(vertices[1]))) > 0
        THEN 'ragged'
    WHEN len(vertices[1]) <> 2 THEN 'width'
    WHEN len(list_filter(vertices, lambda p: p[1] IS NULL OR p[2] IS NULL)) > 0 THEN 'null_value'
END AS error
FROM polygon_frames
