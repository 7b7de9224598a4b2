"""Column expressions built only from Spark's native functions (no Python UDFs)."""
