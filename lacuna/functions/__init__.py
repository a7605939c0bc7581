"""Column expressions and per-partition kernels shared by the operators."""
