WITH losses AS (
    SELECT msg_partition, msg_offset + 1 AS first_missing,
           lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
               AS last_missing,
           'hole' AS loss_kind
    FROM ticket_log
    UNION ALL
    SELECT msg_partition, next_offset, min(msg_offset) - 1, 'aged_out'
    FROM ticket_log JOIN group_positions p USING (msg_partition)
    WHERE group_id = 'ticket-group' AND p.topic = 'client_tickets'
    GROUP BY msg_partition, next_offset
)
SELECT msg_partition, first_missing, last_missing,
       last_missing - first_missing + 1 AS nb_missing, loss_kind
FROM losses
WHERE last_missing >= first_missing
