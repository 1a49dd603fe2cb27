WITH main_types AS (
    SELECT client_id, type_demande AS main_type
    FROM ticket_archive
    WHERE type_demande IS NOT NULL
    GROUP BY client_id, type_demande
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, type_demande) = 1
)
SELECT client_id, count(*) AS nb_tickets,
       count(*) FILTER (priorite IN ('haute', 'critique')) AS nb_urgent,
       min(created_at_ts) AS first_created, max(created_at_ts) AS last_created,
       count(DISTINCT jour) AS active_days, main_type
FROM archive_tickets LEFT JOIN main_types USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, main_type
