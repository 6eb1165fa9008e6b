SELECT matrix_id, sum(v) AS total,
       if(bool_or(isnan(v)), 'nan'::DOUBLE, min(v)) AS smallest, max(v) AS largest
FROM cells
GROUP BY ALL
