"""Readers for warehouse tables, the tag catalog and delimited text."""
