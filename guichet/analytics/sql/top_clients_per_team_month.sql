SELECT equipe_support, date_trunc('month', jour)::DATE AS month_start,
       (row_number() OVER (team_month ORDER BY count(*) DESC, client_id))::INTEGER AS client_rank,
       client_id, count(*) AS nb_tickets, count(*) / sum(count(*)) OVER team_month AS team_share
FROM archive_tickets
WHERE client_id IS NOT NULL AND jour IS NOT NULL
GROUP BY equipe_support, month_start, client_id
WINDOW team_month AS (PARTITION BY equipe_support, month_start)
QUALIFY client_rank <= 10
