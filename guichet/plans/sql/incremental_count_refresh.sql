SELECT jour, type_demande, priorite, count(*) AS nb_tickets FROM log_tickets GROUP BY ALL
