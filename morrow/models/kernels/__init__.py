"""Numerical kernels that Spark tasks run on bounded windows, written in NumPy or, for tight loops, Java."""
