"""Structured Streaming jobs that incrementally update counts, statistics and predictions."""
