WITH weeks AS (
    SELECT DISTINCT client_id, date_trunc('week', jour)::DATE AS active_week
    FROM archive_tickets
    WHERE client_id IS NOT NULL AND jour IS NOT NULL
), cohorts AS (
    SELECT client_id, min(active_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(active_week)) AS cohort_size
    FROM weeks
    GROUP BY client_id
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(*) AS nb_clients, cohort_size, count(*) / cohort_size AS active_share
FROM weeks JOIN cohorts USING (client_id)
GROUP BY cohort_week, weeks_since, cohort_size
