WITH contacts AS (
    SELECT DISTINCT client_id, epoch_us(created_at_ts) AS at_us,
           CASE WHEN type_demande IN ('technique', 'facturation', 'compte')
                THEN type_demande ELSE 'other' END AS kind
    FROM archive_tickets
    WHERE client_id IS NOT NULL AND created_at_ts IS NOT NULL
), steps AS (
    SELECT kind AS from_kind, lead(kind) OVER history AS to_kind,
           lead(at_us) OVER history - at_us AS gap_us
    FROM contacts
    WINDOW history AS (PARTITION BY client_id ORDER BY at_us, kind)
)
SELECT from_kind, to_kind, count(*) AS nb_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_kind) AS from_share,
       avg(gap_us) / 1e6 AS mean_gap_s
FROM steps
WHERE to_kind IS NOT NULL
GROUP BY from_kind, to_kind
