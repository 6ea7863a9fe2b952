WITH cases AS (
    SELECT assigned_team, created_date, epoch_us(created_date) + resolution_hours::HUGEINT * 3600000000 AS closed_us,
           created_date + to_hours(MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS due
    FROM support_cases
    WHERE assigned_team IS NOT NULL AND created_date IS NOT NULL AND resolution_hours > 0
), hours AS (
    SELECT assigned_team,
           unnest(generate_series(TIMESTAMP '2023-10-30 18:00', TIMESTAMP '2024-01-30 18:00', INTERVAL 1 HOUR))
               AS at_hour
    FROM (SELECT DISTINCT assigned_team FROM cases)
)
SELECT h.assigned_team, at_hour, count(created_date) AS open_cases, count(*) FILTER (due < at_hour) AS overdue_cases
FROM hours h
LEFT JOIN cases c ON c.assigned_team = h.assigned_team AND created_date <= at_hour AND epoch_us(at_hour) < closed_us
GROUP BY ALL
