SELECT jour, equipe_support,
       count(*) FILTER (priorite = 'basse') AS nb_basse,
       count(*) FILTER (priorite = 'moyenne') AS nb_moyenne,
       count(*) FILTER (priorite = 'haute') AS nb_haute,
       count(*) FILTER (priorite = 'critique') AS nb_critique,
       count(*) - nb_basse - nb_moyenne - nb_haute - nb_critique AS nb_other,
       count(*) AS nb_tickets
FROM log_tickets
GROUP BY jour, equipe_support
