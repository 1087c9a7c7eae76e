"""Column expressions used across the decoders."""
