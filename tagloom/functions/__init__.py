"""Column expressions used across the engine."""
