"""Column expressions for text, dates, money and messages, using only built-in Spark functions."""
