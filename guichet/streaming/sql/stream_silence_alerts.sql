SELECT equipe_support, msg_ts AS silent_since,
       lead(msg_ts) OVER (PARTITION BY equipe_support ORDER BY msg_ts) AS resumed_at
FROM (SELECT DISTINCT equipe_support, msg_ts FROM log_tickets)
QUALIFY coalesce(resumed_at, max(msg_ts) OVER ()) > msg_ts + INTERVAL 60 MINUTE
