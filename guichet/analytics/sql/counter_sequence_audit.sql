WITH numbers AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN regexp_full_match(value_text, 'event [0-9]{1,18}')
                THEN value_text[7:]::BIGINT END AS n
    FROM decoded_messages
    WHERE log = 'texts'
), steps AS (
    SELECT *, n - lag(n IGNORE NULLS) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
    FROM numbers
)
SELECT msg_partition, count(n) AS nb_numbered, count(*) - count(n) AS nb_other,
       count(*) FILTER (step = 0) AS nb_repeats, count(*) FILTER (step < 0) AS nb_restarts,
       coalesce(sum(step - 1) FILTER (step > 0), 0)::BIGINT AS nb_skipped
FROM steps
GROUP BY msg_partition
