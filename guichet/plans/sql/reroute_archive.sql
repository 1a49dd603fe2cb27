SELECT stored_team, new_team, count(*) AS nb_tickets,
       stored_team IS DISTINCT FROM new_team AS changed,
       min(created_at_ts) AS first_created, max(created_at_ts) AS last_created
FROM (
    SELECT equipe_support AS stored_team, created_at_ts,
           CASE type_demande
               WHEN 'technique' THEN 'Equipe Technique'
               WHEN 'facturation' THEN 'Equipe Facturation'
               WHEN 'compte' THEN 'Equipe Compte'
               ELSE 'Equipe Generale'
           END AS new_team
    FROM archive_tickets
)
GROUP BY stored_team, new_team
