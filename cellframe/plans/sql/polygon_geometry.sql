SELECT polygon_id, t,
       abs(sum(a[1] * b[2] - b[1] * a[2])) / 2 AS area, sum(list_distance(a, b)) AS perimeter,
       min(a[1]) AS min_x, max(a[1]) AS max_x, min(a[2]) AS min_y, max(a[2]) AS max_y
FROM (SELECT polygon_id, t, unnest(closed[:-2]) AS a, unnest(closed[2:]) AS b FROM sound_frames)
GROUP BY ALL
