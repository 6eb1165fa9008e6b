WITH takings AS (
    SELECT course, count(*) AS seats,
           coalesce(sum(fee_clp) FILTER (isfinite(fee_clp) AND fee_clp >= 0), 0) AS fees
    FROM forms
    GROUP BY ALL
),
study AS (
    SELECT course, count(hours) AS members, coalesce(sum(hours), 0)::BIGINT AS total_hours
    FROM (SELECT DISTINCT course, student_id FROM forms) LEFT JOIN student_hours USING (student_id)
    GROUP BY ALL
)
SELECT course, seats, members, total_hours, fees / 980.39 AS fees_usd
FROM takings JOIN study USING (course)
