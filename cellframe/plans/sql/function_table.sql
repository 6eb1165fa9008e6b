SELECT matrix_id, i0, i1, unnest(['exp', 'sqrt', 'sin', 'cos', 'log']) AS fn, v AS x, unnest([
    exp(v),
    CASE WHEN v < 0 THEN 'nan'::DOUBLE ELSE sqrt(v) END,
    CASE WHEN isinf(v) THEN 'nan'::DOUBLE ELSE sin(v) END,
    CASE WHEN isinf(v) THEN 'nan'::DOUBLE ELSE cos(v) END,
    CASE WHEN v < 0 THEN 'nan'::DOUBLE WHEN v = 0 THEN '-inf'::DOUBLE ELSE ln(v) END
]) AS y
FROM cells
