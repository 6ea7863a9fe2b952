WITH weeks AS (
    SELECT assigned_team, created_date::DATE - dayofweek(created_date)::INT AS week_start, count(*) AS total,
           count(*) FILTER (resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS breaches,
           list_sort(list(resolution_hours) FILTER (resolution_hours IS NOT NULL)) AS hours
    FROM support_cases
    WHERE assigned_team IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (hours),
       hours[ceil(50 * len(hours) / 100)::BIGINT] AS median_hours,
       hours[ceil(90 * len(hours) / 100)::BIGINT] AS p90_hours,
       (SELECT 100 * sum(breaches) / sum(total) FROM weeks recent
        WHERE recent.assigned_team = w.assigned_team AND w.week_start - recent.week_start BETWEEN 0
          AND 21) AS breach_pct_4w
FROM weeks w
