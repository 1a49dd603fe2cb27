WITH closes AS (
    SELECT ticket_id, client_id, created_at, jour, equipe_support, msg_ts::DATE AS closed_on
    FROM log_tickets
    WHERE identified AND jour IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, client_id, created_at, closed_on
        ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
), states AS (
    SELECT *, lag(equipe_support) OVER (
        PARTITION BY ticket_id, client_id, created_at ORDER BY closed_on) AS earlier
    FROM closes
), changes AS (
    SELECT closed_on, jour, equipe_support, 'new' AS kind FROM states WHERE earlier IS NULL
    UNION ALL
    SELECT closed_on, jour, equipe_support, 'in' FROM states WHERE earlier <> equipe_support
    UNION ALL
    SELECT closed_on, jour, earlier, 'out' FROM states WHERE earlier <> equipe_support
), counted AS (
    SELECT closed_on, jour, equipe_support, count(*) FILTER (kind = 'new') AS nb_new,
           count(*) FILTER (kind = 'in') AS nb_moved_in,
           count(*) FILTER (kind = 'out') AS nb_moved_out
    FROM changes
    GROUP BY ALL
)
SELECT *, (sum(nb_new + nb_moved_in - nb_moved_out) OVER (
    PARTITION BY jour, equipe_support ORDER BY closed_on))::BIGINT AS nb_tickets
FROM counted
