SELECT student_id, count(*) AS sessions, sum(added)::BIGINT AS total_hours
FROM sessions
GROUP BY ALL
