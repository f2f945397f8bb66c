"""Column expressions for money, time, text, ids and JSON."""
