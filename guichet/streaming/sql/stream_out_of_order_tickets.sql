SELECT msg_partition, msg_offset, created_at_ts,
       max(created_at_ts) OVER (
           PARTITION BY msg_partition ORDER BY msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
FROM log_tickets
QUALIFY created_at_ts < newest_before - INTERVAL 6 HOUR
