"""Structured Streaming jobs that keep readings-derived tables current."""
