"""Structured Streaming jobs over captured frames and responses."""
