SELECT msg_partition, msg_offset, client_id,
       count(technical_ts) OVER past_day AS nb_technical,
       max(technical_ts) OVER past_day AS last_technical_ts
FROM (
    SELECT *,
           CASE WHEN type_demande = 'technique' AND client_id IS NOT NULL THEN msg_ts END
               AS technical_ts
    FROM log_tickets
)
WINDOW past_day AS (
    PARTITION BY client_id ORDER BY msg_ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
QUALIFY type_demande = 'facturation'
