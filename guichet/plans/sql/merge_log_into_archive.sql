WITH added AS (
    SELECT DISTINCT ticket_id, client_id, created_at, jour
    FROM log_tickets ANTI JOIN ticket_archive USING (ticket_id, client_id, created_at)
    WHERE identified
)
SELECT jour, count(*) FILTER (NOT is_new) AS nb_before, count(*) FILTER (is_new) AS nb_added,
       count(*) AS nb_after
FROM (SELECT jour, false AS is_new FROM archive_tickets UNION ALL SELECT jour, true FROM added)
GROUP BY jour
