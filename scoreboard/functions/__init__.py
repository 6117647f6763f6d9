"""Column expressions for parsing and comparing strings, dates and scores."""
