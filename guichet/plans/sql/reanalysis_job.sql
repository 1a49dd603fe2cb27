WITH groups AS (
    SELECT 'tickets_by_type_from_parquet.json' AS output_name, type_demande AS group_value
    FROM archive_tickets
    UNION ALL SELECT 'tickets_by_priority_from_parquet.json', priorite FROM archive_tickets
    UNION ALL SELECT 'tickets_by_team_from_parquet.json', equipe_support FROM archive_tickets
    UNION ALL SELECT 'tickets_by_day_from_parquet.csv', jour::VARCHAR FROM archive_tickets
)
SELECT output_name,
       (row_number() OVER (PARTITION BY output_name ORDER BY group_value NULLS LAST))::INTEGER
           AS sort_position,
       group_value,
       count(*) AS nb_tickets
FROM groups
GROUP BY output_name, group_value
UNION ALL
SELECT 'top_clients_from_parquet.csv',
       (row_number() OVER (ORDER BY count(*) DESC, client_id NULLS LAST))::INTEGER AS place,
       client_id::VARCHAR,
       count(*)
FROM archive_tickets
GROUP BY client_id
QUALIFY place <= 10
