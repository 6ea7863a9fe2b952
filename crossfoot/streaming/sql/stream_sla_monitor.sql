WITH memberships AS (
    SELECT *, created_date::DATE + unnest(range(7))::INT AS period_end
    FROM support_cases
    WHERE assigned_team IS NOT NULL AND created_date IS NOT NULL AND priority IN ('P1', 'P2', 'P3')
)
SELECT assigned_team, priority, period_end, count(*) AS total,
       count(*) FILTER (resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS breaches,
       round_even(1000 * breaches / total, 0) / 10 AS breach_pct
FROM memberships
GROUP BY assigned_team, priority, period_end
