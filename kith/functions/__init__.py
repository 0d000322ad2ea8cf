"""Column expressions for ids, dates, hashing and profile formatting."""
