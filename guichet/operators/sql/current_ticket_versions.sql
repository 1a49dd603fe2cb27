SELECT ticket_id, client_id, created_at, demande, type_demande, priorite,
       count(*) OVER ticket AS nb_messages,
       min(msg_ts) OVER ticket AS first_sent,
       max(msg_ts) OVER ticket AS last_sent
FROM log_tickets
WHERE identified
WINDOW ticket AS (PARTITION BY ticket_id, client_id, created_at)
QUALIFY row_number() OVER (ticket ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
