WITH changes AS (
    SELECT *
    FROM log_tickets
    WHERE identified
    QUALIFY [type_demande, priorite] IS DISTINCT FROM lag([type_demande, priorite]) OVER (
        PARTITION BY ticket_id, client_id, created_at ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT ticket_id, client_id, created_at, (row_number() OVER ticket)::INTEGER AS version_no,
       type_demande, priorite, msg_ts AS valid_from, lead(msg_ts) OVER ticket AS valid_to
FROM changes
WINDOW ticket AS (
    PARTITION BY ticket_id, client_id, created_at ORDER BY msg_ts, msg_partition, msg_offset)
