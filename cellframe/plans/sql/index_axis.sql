SELECT polygon_id, t AS i0, generate_subscripts(vertices, 1) - 1 AS i1, unnest(vertices)[1] AS v
FROM sound_frames
