SELECT ticket_id, count(DISTINCT (client_id, created_at)) AS nb_tickets,
       count(DISTINCT client_id) AS nb_clients, count(DISTINCT origin) = 2 AS in_both
FROM (
    SELECT ticket_id, client_id, created_at, origin FROM log_tickets
    UNION ALL
    SELECT ticket_id, client_id, created_at, 'archive' FROM ticket_archive
)
WHERE ticket_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ticket_id
HAVING nb_tickets >= 2
