"""Batch and streaming analytics for support tickets, on Apache Spark."""
