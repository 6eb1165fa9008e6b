SELECT student_id, name, age, min(student_id) OVER w AS first_id, count(*) OVER w AS group_size
FROM students
WINDOW w AS (PARTITION BY name, age)
QUALIFY group_size > 1
