SELECT msg_partition, msg_offset, ticket_id, client_id, created_at, demande, type_demande, priorite
FROM log_tickets
LEFT JOIN (
    SELECT * FROM group_positions WHERE group_id = 'ticket-group' AND topic = 'client_tickets'
) USING (msg_partition)
WHERE coalesce(msg_offset >= next_offset, true)
