"""Column functions: JSON decoding and typing, text splitting and risk arithmetic."""
