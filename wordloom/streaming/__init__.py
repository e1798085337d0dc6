"""Structured Streaming jobs over arriving corpus lines."""
