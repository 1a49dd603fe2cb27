SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_message'
            WHEN NOT readable THEN 'not_json_object'
            WHEN coalesce(ticket_id, 0) < 1 THEN 'bad_ticket_id'
            WHEN coalesce(client_id, 0) < 1 THEN 'bad_client_id'
            WHEN created_at_ts IS NULL THEN 'bad_created_at'
            WHEN priorite IN ('basse', 'moyenne', 'haute', 'critique') THEN 'valid'
            ELSE 'unknown_priority'
       END AS verdict
FROM log_tickets
