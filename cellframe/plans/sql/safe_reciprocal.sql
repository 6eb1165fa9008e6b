WITH items AS (
    SELECT *, CASE WHEN entry SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN entry::DOUBLE END AS x
    FROM (
        SELECT list_id, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS entry
        FROM value_lists
    )
)
SELECT list_id, pos, entry, 1 / nullif(x, 0) AS reciprocal,
       CASE WHEN x IS NULL THEN 'TypeError' WHEN x = 0 THEN 'ZeroDivisionError' END AS error
FROM items
