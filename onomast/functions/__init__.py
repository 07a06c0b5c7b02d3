"""Column expressions for names, numbers and search patterns, using only built-in Spark functions."""
