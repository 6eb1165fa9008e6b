SELECT matrix_id, i0, i1,
       try_cast(trunc(v) AS BIGINT) AS as_int64,
       if(as_int64 BETWEEN 0 AND 255, as_int64, NULL)::SMALLINT AS as_uint8,
       v <> 0 AS as_bool
FROM cells
