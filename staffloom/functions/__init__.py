"""Column expressions for cases where Spark's built-in functions don't have the required semantics."""
