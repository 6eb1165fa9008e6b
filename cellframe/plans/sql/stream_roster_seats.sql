SELECT enrolment_id, course,
       row_number() OVER (PARTITION BY course ORDER BY enrolled_at, enrolment_id) - 1 AS seat, name
FROM forms
