"""Column expressions for keys, codes, location names, date arithmetic and CSV fields."""
