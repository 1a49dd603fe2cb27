"""Structured Streaming jobs. Each can be stopped at any time without data loss or duplicates."""
