SELECT date_trunc('hour', created_at_ts) AS hour_start, equipe_support, count(*) AS nb_tickets
FROM log_tickets
WHERE msg_ts <= created_at_ts + INTERVAL 24 HOUR
GROUP BY ALL
