"""Structured Streaming versions of the per-article jobs."""
