SELECT client_id, count(*) AS nb_tickets FROM log_tickets GROUP BY ALL
