"""Whole jobs: each reads a warehouse folder, runs the operators and stores or returns the result."""
