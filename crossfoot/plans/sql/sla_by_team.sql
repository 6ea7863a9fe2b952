SELECT assigned_team, count(*) AS total,
       count(*) FILTER (resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS breaches,
       round_even(1000 * breaches / total, 0) / 10 AS breach_pct
FROM support_cases
WHERE assigned_team IS NOT NULL
GROUP BY assigned_team
