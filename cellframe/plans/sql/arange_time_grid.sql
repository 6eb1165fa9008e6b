SELECT polygon_id, k, start + k * 0.5::DOUBLE AS x
FROM (
    SELECT polygon_id, min(t) AS start, unnest(range(2 * (max(t) - min(t)))) AS k
    FROM polygon_frames
    GROUP BY polygon_id
)
