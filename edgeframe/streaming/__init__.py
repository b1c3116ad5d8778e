"""Structured Streaming jobs that incrementally update graph results as edges arrive."""
