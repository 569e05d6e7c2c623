"""Column expressions used across jobs: tokenizers, strict parsers, JSON members, strings and numbers."""
