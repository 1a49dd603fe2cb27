WITH days AS (
    SELECT equipe_support, jour, count(*) AS n
    FROM archive_tickets
    WHERE jour IS NOT NULL
    GROUP BY ALL
)
SELECT d.equipe_support, d.jour, d.n AS nb_tickets,
       sum(past.n) FILTER (past.jour > d.jour - 7) / 7 AS mean_7d,
       max((d.n - past.n) / past.n) FILTER (past.jour = d.jour - 7) AS week_change,
       sum(past.n)::BIGINT AS running_total
FROM days d
JOIN days past ON past.equipe_support IS NOT DISTINCT FROM d.equipe_support AND past.jour <= d.jour
GROUP BY d.equipe_support, d.jour, d.n
