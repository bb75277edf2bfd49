"""Numerical kernels that run inside tasks. Spark handles partitioning; each kernel processes one bounded batch."""
