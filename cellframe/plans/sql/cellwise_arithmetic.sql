SELECT *, a_v + b_v AS added, a_v - b_v AS subtracted, a_v * b_v AS multiplied FROM aligned_cells
