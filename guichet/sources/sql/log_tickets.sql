-- One enriched ticket for each message of the ticket log.
SELECT * FROM new_tickets WHERE origin = 'log'
