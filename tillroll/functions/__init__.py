"""Column expressions built from native Spark functions, and a few scalar formulas."""
