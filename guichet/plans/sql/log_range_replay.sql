SELECT msg_partition, msg_offset, ticket_id, client_id, created_at, demande, type_demande, priorite,
       created_at_ts, equipe_support
FROM log_tickets
WINDOW own AS (PARTITION BY msg_partition)
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_ts >= TIMESTAMP '2026-03-02') OVER own
    AND coalesce(
        msg_offset < min(msg_offset) FILTER (msg_ts >= TIMESTAMP '2026-03-09') OVER own, true)
