"""Structured Streaming versions of the loads, driven by file sources."""
