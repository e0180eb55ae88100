"""Structured Streaming jobs over arriving call records."""
