-- Both logs with their values as text. An invalid value is cut into UTF-8 sequences, and each
-- sequence that does not decode becomes U+FFFD.
SELECT log, topic, msg_partition, msg_offset, msg_value,
       make_timestamp(epoch_us(msg_ts)) AS msg_ts,
       coalesce(
           try(decode(msg_value)),
           array_to_string(list_transform(
               regexp_extract_all(
                   hex(msg_value),
                   '[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F[0-4](?:[89AB].){0,3}|..'),
               lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')
       ) AS value_text
FROM (SELECT 'tickets' AS log, * FROM ticket_log UNION ALL SELECT 'texts', * FROM text_log)
