WITH points AS (
    SELECT polygon_id, generate_subscripts(vertices, 1) - 1 AS vertex, unnest(vertices) AS point
    FROM sound_frames
)
SELECT polygon_id, vertex, coordinate, min(v) AS smallest, max(v) AS largest
FROM (SELECT *, generate_subscripts(point, 1) - 1 AS coordinate, unnest(point) AS v FROM points)
GROUP BY ALL
