WITH members AS (
    SELECT msg_ts, member_name, member_values[list_position(member_names, member_name)] AS member
    FROM (SELECT *, unnest(list_distinct(member_names)) AS member_name FROM log_objects)
)
SELECT member_name,
       CASE WHEN regexp_full_match(member::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN json_type(member) = 'DOUBLE' THEN 'number'
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(member))
       END AS value_kind,
       count(*) AS nb_messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       member_name IN (
           'ticket_id', 'client_id', 'created_at', 'demande', 'type_demande', 'priorite'
       ) AS in_schema
FROM members
GROUP BY member_name, value_kind
