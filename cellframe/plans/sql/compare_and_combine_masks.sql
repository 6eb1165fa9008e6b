SELECT pair_id, i0, i1,
       a_v > 20 AND NOT isnan(a_v) AS p,
       a_v < b_v AND NOT isnan(b_v) AS q,
       p AND q AS p_and_q, p OR q AS p_or_q, NOT p AS not_p
FROM aligned_cells
