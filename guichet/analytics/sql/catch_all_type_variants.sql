-- DuckDB measures edits in bytes, so each character beyond ASCII is first made one byte long.
SELECT type_demande, count(*) AS nb_tickets, count(DISTINCT client_id) AS nb_clients,
       list_filter(
           ['technique', 'facturation', 'compte'],
           lambda known: levenshtein(
               regexp_replace(lower(trim(type_demande, ' ')), '[^[:ascii:]]', '?', 'g'), known) <= 2
       )[1] AS suggested_type
FROM log_tickets
WHERE equipe_support = 'Equipe Generale'
GROUP BY type_demande
