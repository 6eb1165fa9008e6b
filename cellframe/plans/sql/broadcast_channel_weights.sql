SELECT image_id, height, width, [
    pixels[if(channels = 1, f // 3, f) + 1] * (f % 3 + 1) * 10 FOR f IN range(height * width * 3)
] AS weighted
FROM sound_images
WHERE channels IN (1, 3)
