SELECT client_id, count(*) OVER (PARTITION BY client_id) AS nb_tickets,
       ticket_id AS last_ticket_id, created_at_ts AS last_created, type_demande AS last_type,
       priorite AS last_priorite
FROM log_tickets
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY created_at_ts DESC NULLS LAST, msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
