"""Operators and queries that prepare text, page and vector collections for model training."""
