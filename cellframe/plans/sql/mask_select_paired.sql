SELECT pair_id, row_number() OVER (PARTITION BY pair_id ORDER BY i0, i1) - 1 AS pos, a_v AS v
FROM aligned_cells
WHERE b_v > 3 AND NOT isnan(b_v)
