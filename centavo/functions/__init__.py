"""Column expressions for parsing, formatting and arithmetic on scalar values."""
