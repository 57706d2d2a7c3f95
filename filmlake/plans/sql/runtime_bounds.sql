SELECT * FROM runtime_bounds
