WITH marked AS (
    SELECT client_id, created_at_ts, type_demande,
           coalesce(
               created_at_ts - INTERVAL 24 HOUR
                   > lag(created_at_ts) OVER (PARTITION BY client_id ORDER BY created_at_ts),
               true) AS opens
    FROM archive_tickets
    WHERE client_id IS NOT NULL AND created_at_ts IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY created_at_ts)
               AS episode_no
    FROM marked
)
SELECT client_id, episode_no, min(created_at_ts) AS episode_start,
       max(created_at_ts) AS episode_end, count(*) AS nb_tickets,
       count(DISTINCT type_demande) AS nb_types
FROM numbered
GROUP BY ALL
