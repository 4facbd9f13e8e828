"""Column expressions for join keys, order line validation rules and strict string parsing."""
