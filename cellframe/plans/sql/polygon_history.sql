WITH stacked AS (
    SELECT *, row_number() OVER (PARTITION BY polygon_id ORDER BY t) - 1 AS step
    FROM sound_frames
    QUALIFY count(DISTINCT len(vertices)) OVER (PARTITION BY polygon_id) = 1
)
SELECT polygon_id, step, generate_subscripts(closed, 1) - 1 AS vertex, t,
       unnest(closed)[1] AS x, unnest(closed)[2] AS y
FROM stacked
