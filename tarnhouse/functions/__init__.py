"""Column expressions for keys, timestamps, numbers, JSON values, names and coordinates."""
