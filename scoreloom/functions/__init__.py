"""Column expressions: numbers, dates, text, reproducible randomness and vectors."""
