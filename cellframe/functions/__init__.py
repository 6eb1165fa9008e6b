"""Row-level Column expressions that never trigger a shuffle."""
