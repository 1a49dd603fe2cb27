SELECT (row_number() OVER (ORDER BY count(*) DESC, client_id NULLS LAST))::INTEGER AS client_rank,
       client_id, count(*) AS nb_tickets
FROM log_tickets
GROUP BY client_id
QUALIFY client_rank <= 10
