"""Column expressions and executor-side conversions between Arrow and NumPy."""
