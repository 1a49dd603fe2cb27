SELECT 'tickets_enriched_parquet' AS output_name, NULL::VARCHAR AS group_value,
       count(*) AS nb_tickets
FROM log_tickets
UNION ALL SELECT 'tickets_by_type_json', type_demande, count(*) FROM log_tickets GROUP BY 2
UNION ALL SELECT 'tickets_by_priority_json', priorite, count(*) FROM log_tickets GROUP BY 2
UNION ALL SELECT 'tickets_by_team_json', equipe_support, count(*) FROM log_tickets GROUP BY 2
UNION ALL SELECT 'tickets_by_day_csv', jour::VARCHAR, count(*) FROM log_tickets GROUP BY 2
UNION ALL (
    SELECT 'top_clients_csv', client_id::VARCHAR, count(*)
    FROM log_tickets
    GROUP BY client_id
    ORDER BY count(*) DESC, client_id NULLS LAST
    LIMIT 10
)
