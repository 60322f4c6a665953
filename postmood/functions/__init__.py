"""Column expressions: keyword matching, record fields, timestamps, text, wire format."""
