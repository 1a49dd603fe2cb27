SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS nb_messages, count(*) - count(msg_value) AS nb_null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM decoded_messages
GROUP BY topic, msg_partition
