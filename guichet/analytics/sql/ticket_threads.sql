WITH RECURSIVE tickets AS (
    SELECT client_id, ticket_id, created_at_ts,
           min(try_cast(regexp_extract(demande, '#([0-9]+)', 1) AS INTEGER)) AS cited
    FROM archive_tickets
    WHERE client_id IS NOT NULL AND ticket_id IS NOT NULL AND created_at_ts IS NOT NULL
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT t.*, p.created_at_ts AS parent_ts
    FROM tickets t
    ASOF LEFT JOIN tickets p
        ON t.client_id = p.client_id AND t.cited = p.ticket_id AND t.created_at_ts > p.created_at_ts
), walk AS (
    SELECT client_id, ticket_id, created_at_ts, ticket_id AS root_ticket_id,
           created_at_ts AS root_created_ts, 0 AS thread_depth
    FROM linked
    WHERE parent_ts IS NULL
    UNION ALL
    SELECT c.client_id, c.ticket_id, c.created_at_ts, root_ticket_id, root_created_ts,
           thread_depth + 1
    FROM walk p
    JOIN linked c
        ON c.client_id = p.client_id AND c.cited = p.ticket_id AND c.parent_ts = p.created_at_ts
)
SELECT *, count(*) OVER (PARTITION BY client_id, root_ticket_id, root_created_ts) AS thread_size
FROM walk
