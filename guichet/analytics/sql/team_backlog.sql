-- The backlog is the largest excess of tickets over capacity in any span that ends on the day.
WITH days AS (
    SELECT equipe_support, jour, count(*) AS nb_tickets,
           ceil(avg(count(*)) OVER (PARTITION BY equipe_support))::BIGINT AS capacity,
           sum(count(*)) OVER (PARTITION BY equipe_support ORDER BY jour) AS so_far
    FROM archive_tickets
    WHERE jour IS NOT NULL
    GROUP BY equipe_support, jour
)
SELECT d.equipe_support, d.jour, d.nb_tickets, d.capacity,
       greatest(0, max(
           d.so_far - since.so_far + since.nb_tickets - d.capacity * (d.jour - since.jour + 1)
       ))::BIGINT AS backlog
FROM days d
JOIN days since
    ON since.equipe_support IS NOT DISTINCT FROM d.equipe_support AND since.jour <= d.jour
GROUP BY d.equipe_support, d.jour, d.nb_tickets, d.capacity
