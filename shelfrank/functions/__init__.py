"""Column expressions. They perform no I/O and run inside Spark's generated code."""
