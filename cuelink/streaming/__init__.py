"""Structured Streaming versions of the linkage jobs."""
