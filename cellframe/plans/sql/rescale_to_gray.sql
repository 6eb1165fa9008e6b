WITH scaled AS (
    SELECT *, max(v) OVER w - min(v) OVER w AS span,
           if(span = 0 OR isinf(span), 0, (v - min(v) OVER w) / span * 255) AS x
    FROM finite_cells
    WINDOW w AS (PARTITION BY matrix_id)
)
SELECT matrix_id, i0, i1, if(x - trunc(x) = 0.5, 2 * round(x / 2), round(x))::SMALLINT AS gray
FROM scaled
