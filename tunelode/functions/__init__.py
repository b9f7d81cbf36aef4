"""Column expressions and executor-side array kernels."""
