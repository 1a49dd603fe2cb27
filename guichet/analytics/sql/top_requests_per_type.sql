SELECT type_demande,
       (row_number() OVER (PARTITION BY type_demande ORDER BY count(*) DESC, request_text))::INTEGER
           AS request_rank,
       request_text, count(*) AS nb_tickets, count(DISTINCT client_id) AS nb_clients
FROM (
    SELECT *, trim(regexp_replace(lower(demande), '[ \t\r\n]+', ' ', 'g'), ' ') AS request_text
    FROM ticket_archive
)
WHERE request_text <> ''
GROUP BY type_demande, request_text
QUALIFY request_rank <= 10
