"""Column expressions for strict casts, CSV parsing, dates and exact ratios."""
