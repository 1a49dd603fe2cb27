WITH marked AS (
    SELECT client_id, msg_ts, priorite,
           msg_ts - INTERVAL 30 MINUTE
               >= lag(msg_ts) OVER (PARTITION BY client_id ORDER BY msg_ts) AS after_pause
    FROM log_tickets
    WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_id ORDER BY msg_ts) AS burst
    FROM marked
)
SELECT client_id, min(msg_ts) AS burst_start, max(msg_ts) AS burst_end, count(*) AS nb_tickets,
       count(*) FILTER (priorite IN ('haute', 'critique')) AS nb_urgent
FROM numbered
GROUP BY client_id, burst
HAVING count(*) >= 3
