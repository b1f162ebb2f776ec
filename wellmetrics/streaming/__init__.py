"""Structured Streaming jobs over production readings."""
