WITH contacts AS (
    SELECT *,
           lead(created_at_ts) OVER (PARTITION BY client_id, type_demande ORDER BY created_at_ts)
               <= created_at_ts + INTERVAL 168 HOUR AS repeated
    FROM (SELECT DISTINCT client_id, type_demande, created_at_ts FROM archive_tickets)
    WHERE client_id IS NOT NULL AND type_demande IS NOT NULL AND created_at_ts IS NOT NULL
)
SELECT type_demande, date_trunc('week', created_at_ts)::DATE AS week_start,
       count(*) AS nb_contacts, count(*) FILTER (repeated) AS nb_repeated,
       nb_repeated / nb_contacts AS repeat_rate
FROM contacts
GROUP BY type_demande, week_start
