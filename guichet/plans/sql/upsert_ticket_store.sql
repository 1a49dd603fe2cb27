WITH kept AS (
    SELECT ticket_id, client_id, created_at, [demande, type_demande, priorite] AS old_content
    FROM ticket_store
    WHERE ticket_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticket_id, client_id, created_at)
), incoming AS (
    SELECT ticket_id, client_id, created_at, [demande, type_demande, priorite] AS new_content
    FROM log_tickets
    WHERE identified
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, client_id, created_at
        ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT ticket_id, client_id, created_at,
       coalesce(new_content, old_content)[1] AS demande,
       coalesce(new_content, old_content)[2] AS type_demande,
       coalesce(new_content, old_content)[3] AS priorite,
       CASE WHEN old_content IS NULL THEN 'inserted'
            WHEN new_content IS NULL THEN 'kept'
            WHEN old_content IS NOT DISTINCT FROM new_content THEN 'unchanged'
            ELSE 'updated'
       END AS merge_action
FROM kept FULL JOIN incoming USING (ticket_id, client_id, created_at)
