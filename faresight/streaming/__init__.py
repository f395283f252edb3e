"""Structured Streaming jobs: running aggregates over trip streams and incremental file loads."""
