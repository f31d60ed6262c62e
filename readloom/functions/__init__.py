"""Column expressions for text, coordinates, flags, CIGARs, sequences and statistics."""
