"""Column expressions: parsing of provider text, payload hashing and state labels."""
