WITH hours AS (
    SELECT type_demande, date_trunc('hour', created_at_ts) AS hour_start, count(*) AS nb_tickets,
           count(DISTINCT client_id) AS nb_clients
    FROM archive_tickets
    WHERE created_at_ts IS NOT NULL
    GROUP BY ALL
)
SELECT h.type_demande, h.hour_start, h.nb_tickets,
       coalesce(sum(past.nb_tickets), 0) / 4 AS baseline, h.nb_clients
FROM (SELECT *, hour_start - to_days(unnest([7, 14, 21, 28])) AS compared FROM hours) h
LEFT JOIN hours past
    ON past.type_demande IS NOT DISTINCT FROM h.type_demande AND past.hour_start = h.compared
WHERE h.hour_start::DATE - 28 IN (SELECT jour FROM archive_tickets)
GROUP BY h.type_demande, h.hour_start, h.nb_tickets, h.nb_clients
HAVING h.nb_tickets >= 5 AND h.nb_tickets > 3 * baseline
