"""Ticket sources: message logs, exported files, databases and generators."""
