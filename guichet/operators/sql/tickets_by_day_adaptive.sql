SELECT 'ticket_archive' AS source_table, jour, count(*) AS nb_tickets
FROM archive_tickets
GROUP BY jour
UNION ALL
SELECT 'ticket_outbox', jour, count(*) FROM new_tickets WHERE origin = 'outbox' GROUP BY jour
