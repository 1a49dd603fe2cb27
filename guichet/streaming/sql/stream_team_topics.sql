SELECT msg_partition, msg_offset,
       CASE WHEN NOT readable THEN 'tickets_illisibles'
            WHEN type_demande IN ('technique', 'facturation', 'compte')
            THEN 'tickets_' || type_demande
            ELSE 'tickets_generale'
       END AS out_topic,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM log_tickets
