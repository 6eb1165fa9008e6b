SELECT course, CASE WHEN s.student_id IS NULL THEN n.degree ELSE s.degree END AS degree, currency,
       count(*) AS forms, count(*) FILTER (s.student_id IS NULL) AS by_name,
       sum(fee_clp) / any_value(rate::DOUBLE) AS amount
FROM forms f
LEFT JOIN students s ON s.student_id = f.student_id
LEFT JOIN (
    SELECT lower(name) AS name, min(degree) AS degree FROM students GROUP BY 1 HAVING count(*) = 1
) n ON n.name = lower(f.name)
CROSS JOIN (VALUES ('USD', 980.39), ('JPY', 6.48), ('AUD', 636.63)) rates (currency, rate)
WHERE (s.student_id IS NOT NULL OR n.name IS NOT NULL) AND isfinite(fee_clp) AND fee_clp >= 0
GROUP BY 1, 2, 3
