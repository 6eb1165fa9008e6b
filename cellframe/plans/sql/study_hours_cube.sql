SELECT dense_rank() OVER (ORDER BY student_id) - 1 AS i0,
       (week_start - min(week_start) OVER ()) // 7 AS i1,
       day - week_start AS i2, student_id, week_start, v,
       v - sum(v) OVER (PARTITION BY day) / count(DISTINCT student_id) OVER () AS excess
FROM (
    SELECT student_id, logged_at::DATE AS day, date_trunc('week', logged_at)::DATE AS week_start,
           sum(added)::BIGINT AS v
    FROM sessions GROUP BY ALL
)
