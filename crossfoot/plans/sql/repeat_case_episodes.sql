WITH known AS (
    SELECT *, epoch_us(created_date) - lag(epoch_us(created_date))
                  OVER (PARTITION BY customer_id, case_type ORDER BY created_date) AS pause
    FROM support_cases
    WHERE case_id IS NOT NULL AND customer_id IS NOT NULL AND case_type IS NOT NULL AND created_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 168 * 3600000000)
                  OVER (PARTITION BY customer_id, case_type ORDER BY created_date) AS episode
    FROM known
)
SELECT customer_id, case_type, min(created_date) AS first_created, max(created_date) AS last_created,
       count(DISTINCT case_id) AS case_count, count(DISTINCT assigned_team) AS team_count,
       count(DISTINCT case_id) FILTER (resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS breached_cases
FROM numbered
GROUP BY customer_id, case_type, episode
HAVING case_count > 1
