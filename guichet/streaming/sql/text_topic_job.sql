SELECT value_text, count(*) AS nb_messages
FROM decoded_messages
WHERE log = 'texts' AND msg_value IS NOT NULL
GROUP BY ALL
