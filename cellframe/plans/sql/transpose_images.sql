SELECT image_id, [channels, width, height]::BIGINT[] AS shape,
       list(p ORDER BY f % channels, f // channels % width, f) AS transposed
FROM (
    SELECT * EXCLUDE (pixels), generate_subscripts(pixels, 1) - 1 AS f, unnest(pixels) AS p
    FROM sound_images
)
GROUP BY ALL
