SELECT msg_partition, msg_offset, equipe_support,
       row_number() OVER (
           PARTITION BY equipe_support
           ORDER BY list_position(['critique', 'haute', 'moyenne', 'basse'], priorite) NULLS LAST,
                    created_at_ts NULLS LAST, msg_partition, msg_offset) AS queue_position,
       ticket_id, priorite, created_at_ts
FROM log_tickets
