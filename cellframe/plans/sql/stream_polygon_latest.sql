SELECT polygon_id, count(*) AS frames, max(f.t) AS t, arg_max(closed, f.t) AS vertices
FROM sound_frames f
GROUP BY polygon_id
