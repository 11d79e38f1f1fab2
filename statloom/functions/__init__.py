"""Column expressions that Spark does not provide, composed entirely of built-in functions."""
