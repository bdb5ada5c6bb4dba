"""Column expressions for parsing amounts, timestamps, CSV fields and place names from raw strings."""
