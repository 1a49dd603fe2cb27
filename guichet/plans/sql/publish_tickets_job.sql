SELECT 'client_tickets' AS topic, 6 AS nb_members, * FROM ticket_outbox
