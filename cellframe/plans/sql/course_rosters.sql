SELECT course, list(name ORDER BY enrolled_at, enrolment_id) AS roster, count(*) AS seats
FROM forms
GROUP BY ALL
