"""Column expressions and vectorized text-processing helpers."""
