"""Structured Streaming jobs. Each recovers from a restart without data loss or duplicates."""
