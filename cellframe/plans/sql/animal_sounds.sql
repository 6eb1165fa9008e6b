SELECT student_id, pet,
       CASE lower(pet)
           WHEN 'gato' THEN 'miau' WHEN 'perro' THEN 'guau' WHEN 'fox' THEN 'video'
       END AS sound,
       CASE WHEN sound IS NULL THEN 'animal no reconocido :(' END AS error
FROM students
