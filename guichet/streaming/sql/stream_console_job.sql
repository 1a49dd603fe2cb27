SELECT type_demande, count(*) AS nb_tickets, count(*) AS nb_emitted FROM log_tickets GROUP BY ALL
