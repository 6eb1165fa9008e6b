SELECT image_id, layer, count(DISTINCT place // channels) FILTER (gap > 20) AS foreground,
       max(gap) AS largest, avg(change) AS mean_change
FROM (
    SELECT *, abs(v * count(*) OVER pixel - sum(v) OVER pixel) / count(*) OVER pixel AS gap,
           abs(v - lag(v) OVER (pixel ORDER BY layer)) AS change
    FROM (
        SELECT image_id, height, width, channels,
               rank() OVER (PARTITION BY height, width, channels ORDER BY image_id) - 1 AS layer,
               generate_subscripts(pixels, 1) - 1 AS place, unnest(pixels) AS v
        FROM sound_images WHERE kind IN ('gray', 'rgb')
    )
    WINDOW pixel AS (PARTITION BY height, width, channels, place)
)
GROUP BY ALL
