"""Structured Streaming jobs that keep results current as incident versions arrive."""
