SELECT student_id, name, age, if(age >= 27, 100, start_hours) AS start_hours,
       coalesce(age >= 27, false) AS chosen
FROM students
