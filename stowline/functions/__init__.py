"""Column expressions shared by the queries, using only Spark built-in functions."""
