"""Column expressions: text, URLs, HTML and numeric vectors."""
