"""Column expressions. Like Spark's built-in functions, each accepts columns or column names."""
