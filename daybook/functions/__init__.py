"""Column expressions: time parsing, payload parsing, names, dates and JSON encoding."""
