WITH counts AS (
    SELECT msg_partition, decode(msg_key) AS key_text, count(*) AS nb_messages,
           count(*) / sum(count(*)) OVER (PARTITION BY msg_partition) AS partition_share
    FROM ticket_log
    GROUP BY msg_partition, key_text
)
SELECT msg_partition,
       (row_number() OVER (PARTITION BY msg_partition ORDER BY nb_messages DESC, key_text))::INTEGER
           AS key_rank,
       key_text, nb_messages, partition_share
FROM counts
WHERE key_text IS NOT NULL
QUALIFY key_rank <= 3
