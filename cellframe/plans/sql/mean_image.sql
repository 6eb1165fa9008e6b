WITH means AS (
    SELECT label, height, width, channels, f, count(*) AS n_images, avg(p) AS mean
    FROM (
        SELECT coalesce(label, 'unlabelled') AS label, height, width, channels,
               generate_subscripts(pixels, 1) AS f, unnest(pixels) AS p
        FROM sound_images
    )
    GROUP BY ALL
)
SELECT label, height, width, channels, n_images, list(mean ORDER BY f) AS mean_pixels
FROM means
GROUP BY ALL
