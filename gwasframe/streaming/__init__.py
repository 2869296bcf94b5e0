"""Structured Streaming jobs over delivered trait files."""
