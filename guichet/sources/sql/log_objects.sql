-- Ticket messages with their top-level JSON members, last first; null unless it is an object.
SELECT *,
       list_reverse(json_keys(object)) AS member_names,
       list_reverse(json_extract(object, '$.*')) AS member_values
FROM (
    SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS object
    FROM decoded_messages
    WHERE log = 'tickets'
)
