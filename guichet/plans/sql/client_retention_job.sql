WITH active AS (
    SELECT client_id FROM archive_tickets WHERE created_at_ts >= '2026-03-01'
    UNION SELECT client_id FROM log_tickets WHERE msg_ts >= '2026-03-01'
    UNION SELECT client_id FROM ticket_store
          WHERE make_timestamp(epoch_us(stored_at)) >= '2026-03-01'
), tickets AS (
    SELECT *, client_id IS NULL OR client_id IN (FROM active) AS stays
    FROM (SELECT 'ticket_archive' AS source_table, * FROM ticket_archive
          UNION ALL BY NAME SELECT 'ticket_store' AS source_table, * FROM ticket_store)
)
SELECT source_table, ticket_id, CASE WHEN stays THEN client_id END AS client_id, created_at,
       CASE WHEN stays THEN demande END AS demande, type_demande, priorite
FROM tickets
