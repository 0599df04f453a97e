"""Column expressions built entirely from native Spark functions, with no Python UDFs."""
