"""Column expressions. All use only Spark built-in functions, and none triggers a job."""
