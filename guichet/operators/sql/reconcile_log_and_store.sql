WITH sent AS (
    SELECT ticket_id, client_id, created_at, count(*) AS n
    FROM log_tickets
    WHERE identified
    GROUP BY ALL
), kept AS (
    SELECT ticket_id, client_id, created_at, count(*) AS n,
           bool_or(NOT EXISTS (
               SELECT 1 FROM log_tickets m
               WHERE m.ticket_id = s.ticket_id AND m.client_id = s.client_id
                 AND m.created_at = s.created_at
                 AND m.demande IS NOT DISTINCT FROM s.demande
                 AND m.type_demande IS NOT DISTINCT FROM s.type_demande
                 AND m.priorite IS NOT DISTINCT FROM s.priorite)) AS differs
    FROM ticket_store s
    WHERE ticket_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ticket_id, client_id, created_at
)
SELECT ticket_id, client_id, created_at,
       coalesce(sent.n, 0) AS nb_messages,
       coalesce(kept.n, 0) AS nb_stored,
       CASE WHEN kept.n IS NULL THEN 'missing_in_store'
            WHEN sent.n IS NULL THEN 'only_in_store'
            WHEN differs THEN 'content_differs'
            WHEN kept.n > sent.n THEN 'extra_copies'
            WHEN kept.n < sent.n THEN 'fewer_copies'
       END AS finding
FROM sent FULL JOIN kept USING (ticket_id, client_id, created_at)
WHERE finding IS NOT NULL
