SELECT DISTINCT ticket_id, client_id, created_at, demande, type_demande, priorite
FROM log_tickets
WHERE identified
UNION ALL
SELECT ticket_id, client_id, created_at, demande, type_demande, priorite
FROM log_tickets
WHERE NOT identified
