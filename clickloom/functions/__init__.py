"""Column expressions: time fields, strict field parsers and statistics."""
