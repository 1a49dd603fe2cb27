"""Extracting the main text of web pages."""
