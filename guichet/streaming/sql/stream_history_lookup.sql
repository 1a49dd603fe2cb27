SELECT msg_partition, msg_offset, client_id,
       (SELECT count(*) FROM archive_tickets a WHERE a.client_id = t.client_id) AS nb_archived,
       (SELECT count(*) FROM archive_tickets a
        WHERE a.client_id = t.client_id AND a.type_demande = t.type_demande) AS nb_same_type,
       (SELECT max(a.created_at_ts) FROM archive_tickets a WHERE a.client_id = t.client_id)
           AS last_archived
FROM log_tickets t
