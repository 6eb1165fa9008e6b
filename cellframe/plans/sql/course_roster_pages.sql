SELECT course, seat // 500 AS page, list(name ORDER BY seat) AS names
FROM (
    SELECT *, row_number() OVER (PARTITION BY course ORDER BY enrolled_at, enrolment_id) - 1 AS seat
    FROM forms
)
GROUP BY ALL
