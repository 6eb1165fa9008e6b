SELECT image_id, [p::BIGINT * 10 FOR p IN pixels] AS scaled,
       [p::BIGINT * p FOR p IN pixels] AS squared
FROM sound_images
