SELECT enrolment_id, count(s.student_id) AS matches, min(s.student_id) AS first_student_id
FROM forms f
LEFT JOIN students s ON s.name IS NOT DISTINCT FROM f.name AND s.age IS NOT DISTINCT FROM f.age
GROUP BY ALL
