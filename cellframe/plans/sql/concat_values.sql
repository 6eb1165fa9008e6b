SELECT student_id,
       CASE WHEN skills IS NOT NULL AND hobbies IS NOT NULL THEN skills || hobbies END AS interests,
       name || ' ' || degree AS heading
FROM students
