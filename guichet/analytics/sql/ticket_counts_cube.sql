SELECT grouping(jour, type_demande, priorite, equipe_support)::INTEGER AS rolled_up,
       jour, type_demande, priorite, equipe_support, count(*) AS nb_tickets
FROM archive_tickets
GROUP BY CUBE (jour, type_demande, priorite, equipe_support)
HAVING count(*) > 0
