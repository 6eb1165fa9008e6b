WITH filled AS (
    SELECT student_id, coalesce(name, 'None') AS name,
           coalesce(greeting.farewell, 'See you later') AS farewell,
           coalesce(greeting.nicknames, ['amigo']) AS nicknames
    FROM students
)
SELECT student_id, 'Mi nombre es ' || name || ', gusto en conocerte!' AS introduction,
       CASE WHEN len(nicknames) > 0 THEN
           'Hello ' || name || ', ' || farewell || ' ''' || coalesce(nicknames[1], 'None') || '''.'
       END AS message,
       CASE WHEN len(nicknames) = 0 THEN 'IndexError' END AS error
FROM filled
