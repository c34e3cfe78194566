"""Column expressions: validation rules, MinHash, weights and error metrics."""
