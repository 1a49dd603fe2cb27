SELECT * EXCLUDE (jour) FROM archive_tickets
