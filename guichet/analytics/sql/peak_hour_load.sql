SELECT *
FROM (
    SELECT equipe_support, jour,
           count(*) OVER (
               PARTITION BY equipe_support ORDER BY epoch_us(created_at_ts)
               RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS peak_load,
           created_at_ts AS peak_at
    FROM archive_tickets
    WHERE created_at_ts IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY equipe_support, jour ORDER BY peak_load DESC, peak_at) = 1
