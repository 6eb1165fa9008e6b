SELECT student_id, name, hours AS total_hours,
       coalesce(name, 'None') || ' ha estudiado ' || hours || ' horas.' AS description
FROM student_hours
