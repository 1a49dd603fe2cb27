SELECT window_start, count(*) AS nb_tickets,
       count(*) FILTER (priorite IN ('haute', 'critique')) AS nb_urgent,
       nb_urgent / nb_tickets AS urgent_share
FROM (
    SELECT priorite,
           time_bucket(INTERVAL 15 MINUTE, msg_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM log_tickets
)
GROUP BY window_start
