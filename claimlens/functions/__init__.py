"""Column-expression helpers: HTML, text, dates and rounding, all built from Spark SQL functions."""
