SELECT msg_partition, msg_offset, ticket_id, client_id, created_at, demande, type_demande, priorite
FROM log_tickets
