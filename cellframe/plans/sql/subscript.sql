SELECT polygon_id, '[0,0:2]' AS selector, unnest([0, 0, 1, 1])::BIGINT AS i0,
       unnest([0, 1, 0, 1])::BIGINT AS i1, unnest(vertices[1] || vertices[2]) AS v
FROM sound_frames
WHERE t = 0
UNION ALL
SELECT polygon_id, '[:,0:1,1]', t, 0, vertices[1][2] FROM sound_frames
