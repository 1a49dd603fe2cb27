WITH days AS (
    SELECT msg_ts::DATE AS sent_on, count(*) AS n,
           list_sort(list(epoch_us(msg_ts) - epoch_us(created_at_ts))) AS delays,
           count(*) FILTER (msg_ts < created_at_ts) AS nb_negative
    FROM log_tickets
    WHERE created_at_ts IS NOT NULL
    GROUP BY sent_on
)
SELECT sent_on AS jour, n AS nb_tickets,
       delays[(50 * n + 99) // 100] AS p50_us,
       delays[(95 * n + 99) // 100] AS p95_us,
       delays[(99 * n + 99) // 100] AS p99_us,
       delays[n] AS max_us, nb_negative
FROM days
