"""Incremental Structured Streaming jobs that accept arbitrarily late data."""
