WITH contacts AS (
    SELECT client_id, type_demande, created_at_ts, max(urgency) AS urgency,
           arg_max(priorite, urgency) AS priorite
    FROM (
        SELECT *, list_position(['basse', 'moyenne', 'haute', 'critique'], priorite) AS urgency
        FROM archive_tickets
    )
    WHERE client_id IS NOT NULL AND type_demande IS NOT NULL AND created_at_ts IS NOT NULL
      AND urgency IS NOT NULL
    GROUP BY ALL
)
SELECT client_id, type_demande, created_at_ts, priorite,
       lag(created_at_ts) OVER thread AS previous_ts,
       lag(priorite) OVER thread AS previous_priorite
FROM contacts
WINDOW thread AS (PARTITION BY client_id, type_demande ORDER BY created_at_ts)
QUALIFY urgency > lag(urgency) OVER thread AND created_at_ts <= previous_ts + INTERVAL 24 HOUR
