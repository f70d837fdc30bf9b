"""Column expressions: field parsing, neighborhood names, words, display formatting."""
