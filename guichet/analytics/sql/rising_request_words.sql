WITH used AS (
    SELECT date_trunc('week', jour)::DATE AS week_start,
           list_distinct(regexp_extract_all(lower(demande), '[\p{L}\p{M}]{4,}')) AS words
    FROM archive_tickets
    WHERE jour IS NOT NULL AND demande IS NOT NULL
), weekly AS (
    SELECT week_start, word, count(*) AS n
    FROM (SELECT week_start, unnest(words) AS word FROM used)
    GROUP BY ALL
)
SELECT w.week_start,
       (row_number() OVER (
           PARTITION BY w.week_start ORDER BY w.n - coalesce(p.n, 0) DESC, w.word))::INTEGER
           AS word_rank,
       w.word, w.n AS nb_tickets, coalesce(p.n, 0) AS nb_previous
FROM weekly w
LEFT JOIN weekly p ON p.word = w.word AND p.week_start = w.week_start - 7
WHERE w.n > coalesce(p.n, 0) AND w.week_start - 7 IN (SELECT week_start FROM used)
QUALIFY word_rank <= 10
