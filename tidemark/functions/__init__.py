"""Column expressions: numbers in text, UTF-8 decoding, log-line grammars, click
JSON and calendar arithmetic on epoch values."""
