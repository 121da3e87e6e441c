"""Column expressions for type conversion, string comparison, monetary amounts, timestamps and JSON."""
