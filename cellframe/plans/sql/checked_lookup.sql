SELECT list_id, step, pos, entry, error FROM lookups
