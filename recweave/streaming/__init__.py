"""Structured Streaming jobs over arriving rating and review files."""
