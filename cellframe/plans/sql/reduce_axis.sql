SELECT matrix_id, axis, pos, max(v) AS largest,
       if(bool_or(isnan(v)), 'nan'::DOUBLE, min(v)) AS smallest, sum(v) AS total
FROM (SELECT matrix_id, unnest([0, 1])::BIGINT AS axis, unnest([i1, i0]) AS pos, v FROM cells)
GROUP BY ALL
