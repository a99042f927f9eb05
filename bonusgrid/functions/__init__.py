"""Column expressions: money, dates, names and the German CSV dialect."""
