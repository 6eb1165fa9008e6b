SELECT matrix_id, i0, place::BIGINT AS i1, v
FROM (SELECT *, unnest([0, 1, 2, 3]) AS place, unnest([0, 2, 0, n - 1]) AS wanted FROM shaped_cells)
WHERE n >= 3 AND flat % n = wanted
