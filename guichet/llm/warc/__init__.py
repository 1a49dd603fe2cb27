"""Reading and writing web archives (WARC, ISO 28500)."""
