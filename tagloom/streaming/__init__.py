"""Structured Streaming jobs over the action log."""
