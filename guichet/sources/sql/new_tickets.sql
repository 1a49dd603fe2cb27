-- The enriched tickets of the log, the outbox and the store.
WITH members AS (
    SELECT *,
           member_values[list_position(member_names, 'ticket_id')] AS ticket_id_json,
           member_values[list_position(member_names, 'client_id')] AS client_id_json
    FROM log_objects
), tickets AS (
    SELECT 'log' AS origin, msg_partition, msg_offset, msg_ts, msg_value,
           object IS NOT NULL AS readable,
           CASE WHEN json_type(ticket_id_json) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(ticket_id_json AS INTEGER) END AS ticket_id,
           CASE WHEN json_type(client_id_json) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(client_id_json AS INTEGER) END AS client_id,
           member_values[list_position(member_names, 'created_at')] ->> '$' AS created_at,
           member_values[list_position(member_names, 'demande')] ->> '$' AS demande,
           member_values[list_position(member_names, 'type_demande')] ->> '$' AS type_demande,
           member_values[list_position(member_names, 'priorite')] ->> '$' AS priorite
    FROM members
    UNION ALL BY NAME
    SELECT 'outbox' AS origin, * FROM ticket_outbox
    UNION ALL BY NAME
    SELECT 'store' AS origin, * EXCLUDE (row_id, stored_at) FROM ticket_store
), timed AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(
                    created_at,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')
                THEN NULL
                WHEN regexp_matches(created_at, '(Z|[+-]\d\d:\d\d)$')
                THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ)))
                ELSE try_cast(created_at AS TIMESTAMP)
           END AS created_at_ts
    FROM tickets
)
SELECT *,
       created_at_ts::DATE AS jour,
       ticket_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL AS identified,
       CASE type_demande
           WHEN 'technique' THEN 'Equipe Technique'
           WHEN 'facturation' THEN 'Equipe Facturation'
           WHEN 'compte' THEN 'Equipe Compte'
           ELSE 'Equipe Generale'
       END AS equipe_support,
       CASE type_demande
           WHEN 'technique' THEN 'Equipe Tech'
           WHEN 'facturation' THEN 'Equipe Billing'
           ELSE 'Equipe Support'
       END AS support_team
FROM timed
