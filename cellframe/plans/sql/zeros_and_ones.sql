SELECT matrix_id, flat // n AS i0, flat % n AS i1, 0::DOUBLE AS zero_v, 1::DOUBLE AS one_v
FROM (SELECT *, unnest(range(m * n)) AS flat FROM shapes)
