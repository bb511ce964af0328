"""Column expressions for time, text and JSON values."""
