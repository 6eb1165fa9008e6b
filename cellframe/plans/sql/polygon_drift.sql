WITH moves AS (
    SELECT b.polygon_id, b.t, unnest(a.vertices[:-2]) AS origin, unnest(b.vertices[:-2]) AS goal
    FROM sound_frames a
    JOIN sound_frames b
      ON b.polygon_id = a.polygon_id AND b.t - 1 = a.t AND len(b.vertices) = len(a.vertices)
)
SELECT polygon_id, t,
       avg(list_distance(origin, goal)) AS mean_move, max(list_distance(origin, goal)) AS max_move
FROM moves
GROUP BY ALL
