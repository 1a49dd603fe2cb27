SELECT unnest(['tickets_enriched_parquet', 'tickets_by_type_json', 'tickets_by_priority_json',
               'tickets_by_team_json', 'tickets_by_day_csv', 'top_clients_csv']) AS output_name,
       unnest(['parquet', 'json', 'json', 'json', 'csv', 'csv']) AS file_format,
       true AS written,
       unnest([count(*), count(DISTINCT [type_demande]), count(DISTINCT [priorite]),
               count(DISTINCT [equipe_support]), count(DISTINCT [jour]),
               least(10, count(DISTINCT [client_id]))]) AS nb_rows
FROM log_tickets
