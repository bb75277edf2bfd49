"""Column expressions: dates, numbers, text and polynomials."""
