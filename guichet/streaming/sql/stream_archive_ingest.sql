SELECT jour, equipe_support, count(*) AS nb_tickets FROM log_tickets GROUP BY ALL
