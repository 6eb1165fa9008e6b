WITH visits AS (
    SELECT list_id, step, pos,
           CASE WHEN entry SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN entry::DOUBLE END AS x,
           coalesce(
               error, CASE WHEN x IS NULL THEN 'TypeError' WHEN x = 0 THEN 'ZeroDivisionError' END
           ) AS error
    FROM lookups
)
SELECT list_id, step, pos, 1 / nullif(x, 0) AS reciprocal, error
FROM visits
QUALIFY step <= coalesce(min(step) FILTER (error IS NOT NULL) OVER (PARTITION BY list_id), step)
