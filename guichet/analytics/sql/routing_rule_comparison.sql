SELECT jour, equipe_support, support_team, count(*) AS nb_tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY jour, support_team) AS support_team_share
FROM log_tickets
GROUP BY jour, equipe_support, support_team
