SELECT assigned_team, round_even(10 * sum(resolution_hours) / count(resolution_hours), 0) / 10 AS avg_res_hours
FROM support_cases
WHERE assigned_team IS NOT NULL
GROUP BY assigned_team
