WITH counts AS (
    SELECT equipe_support AS team,
           isodow(created_at_ts AT TIME ZONE 'Europe/Paris') AS weekday,
           hour(created_at_ts AT TIME ZONE 'Europe/Paris') AS clock_hour,
           count(*) AS n
    FROM ticket_archive
    WHERE created_at_ts IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT equipe_support, (cell // 24 + 1)::INTEGER AS local_weekday,
           (cell % 24)::INTEGER AS local_hour
    FROM (SELECT DISTINCT team AS equipe_support, unnest(range(168)) AS cell FROM counts)
)
SELECT cells.*, coalesce(n, 0) AS nb_tickets,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY equipe_support) AS team_share
FROM cells
LEFT JOIN counts ON team IS NOT DISTINCT FROM equipe_support
    AND weekday = local_weekday AND clock_hour = local_hour
