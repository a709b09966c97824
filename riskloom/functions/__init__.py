"""Column expressions for string parsing, monetary amounts, dates and names."""
