"""Column expressions and per-batch Python helpers."""
