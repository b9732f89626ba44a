"""Column expressions shared by the operators, implemented with Spark built-in functions only."""
