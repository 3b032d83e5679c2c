"""Column expressions, all composed of Spark's built-in functions."""
