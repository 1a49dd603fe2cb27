SELECT client_id, count(*) AS nb_tickets
FROM log_tickets
GROUP BY ALL
ORDER BY nb_tickets DESC, client_id NULLS LAST
LIMIT 10
