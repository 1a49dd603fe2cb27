SELECT client_id, count(*) AS nb_tickets, row_number() OVER ranking AS client_rank,
       (sum(count(*)) OVER ranking)::BIGINT AS cumulative_tickets,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM ticket_archive
WHERE client_id IS NOT NULL
GROUP BY client_id
WINDOW ranking AS (ORDER BY count(*) DESC, client_id)
