SELECT type_demande, count(*) AS nb_tickets
FROM (
    SELECT type_demande
    FROM log_tickets
    QUALIFY min(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC)
        >= TIMESTAMP '2026-03-23'
)
GROUP BY ALL
