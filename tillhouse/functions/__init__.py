"""Column expressions for text, money, dates and classification rules."""
