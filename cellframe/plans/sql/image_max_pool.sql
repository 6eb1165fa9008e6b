WITH blocks AS (
    SELECT image_id, (height + 1) // 2 AS out_height, (width + 1) // 2 AS out_width, channels,
           f // channels // width // 2 AS y, f // channels % width // 2 AS x, f % channels AS c,
           max(p) AS largest
    FROM (
        SELECT * EXCLUDE (pixels), generate_subscripts(pixels, 1) - 1 AS f, unnest(pixels) AS p
        FROM sound_images
    )
    GROUP BY ALL
)
SELECT image_id, out_height, out_width, channels, list(largest ORDER BY y, x, c) AS pooled
FROM blocks
GROUP BY ALL
