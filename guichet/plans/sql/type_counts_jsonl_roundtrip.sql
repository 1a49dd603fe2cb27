WITH counts AS (SELECT type_demande, count(*) AS nb_tickets FROM ticket_archive GROUP BY ALL)
SELECT 'omit_nulls' AS null_style, *, type_demande IS NOT NULL AS has_type_member FROM counts
UNION ALL
SELECT 'explicit_nulls', *, true FROM counts
