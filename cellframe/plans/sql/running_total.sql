SELECT event_id, student_id, added,
       sum(added) OVER (PARTITION BY student_id ORDER BY logged_at, event_id)::BIGINT AS total_hours
FROM sessions
