"""Column expressions for parsing sheet cells, deriving calendar periods and decoding dropdown values."""
