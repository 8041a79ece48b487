"""Continuous versions of the hourly-feed jobs (Structured Streaming)."""
