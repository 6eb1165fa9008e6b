SELECT image_id, height, width, [
    [(p::INT * 255 % 256)::SMALLINT FOR p IN pixels[y * width + 1:(y + 1) * width]]
    FOR y IN range(height)
] AS gray
FROM sound_images
WHERE kind = 'mask' AND channels = 1
