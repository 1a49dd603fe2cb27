WITH published AS (SELECT * FROM new_tickets WHERE origin <> 'store')
SELECT *, nb_exported AS nb_reanalysed
FROM (
    SELECT 'type' AS report_name, type_demande AS group_value, count(*) AS nb_exported
    FROM published
    GROUP BY 2
    UNION ALL SELECT 'priority', priorite, count(*) FROM published GROUP BY 2
    UNION ALL SELECT 'team', equipe_support, count(*) FROM published GROUP BY 2
    UNION ALL SELECT 'day', jour::VARCHAR, count(*) FROM published GROUP BY 2
    UNION ALL (
        SELECT 'top_clients', client_id::VARCHAR, count(*)
        FROM published
        GROUP BY client_id
        ORDER BY count(*) DESC, client_id NULLS LAST
        LIMIT 10
    )
)
