"""Core transformations as lazy DataFrame plans: clean each table, join them, and count dropped rows."""
