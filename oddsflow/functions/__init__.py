"""Column expressions for text, prices and times."""
