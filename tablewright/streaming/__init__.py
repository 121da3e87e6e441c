"""Structured Streaming jobs that update tables incrementally as changes arrive."""
