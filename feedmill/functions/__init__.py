"""Column expressions for delimited text, tokens, timestamps and paths."""
