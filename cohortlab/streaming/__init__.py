"""Structured Streaming jobs over loads of the draft tables."""
