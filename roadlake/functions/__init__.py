"""Column expressions for parsing cells, codes, dates and coordinates."""
