SELECT *, (sum(records) OVER ())::BIGINT AS total_records
FROM (
    SELECT split_part(name, ' ', 1) AS first_name, count(*) AS records
    FROM students
    WHERE name IS NOT NULL
    GROUP BY ALL
)
