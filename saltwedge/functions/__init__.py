"""Column expressions. All use only Spark built-in functions and accept a column or a column name."""
