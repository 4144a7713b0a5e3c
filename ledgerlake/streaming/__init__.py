"""Structured Streaming versions of the incremental warehouse jobs."""
