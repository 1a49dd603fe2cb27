"""Sinks that stay correct when a task, a batch or a whole run is retried."""
