-- The archive with its stored times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(created_at_ts)) AS created_at_ts),
       make_timestamp(epoch_us(created_at_ts))::DATE AS jour
FROM ticket_archive
