"""Full-text search: lexeme extraction, an inverted index, and indexed and full-scan queries."""
