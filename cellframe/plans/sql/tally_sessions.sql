SELECT student_id, count(event_id) AS sessions
FROM students LEFT JOIN sessions USING (student_id)
GROUP BY ALL
