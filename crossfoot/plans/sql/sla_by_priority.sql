SELECT priority, count(*) AS total,
       count(*) FILTER (resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS breaches,
       round_even(1000 * breaches / total, 0) / 10 AS breach_pct,
       round_even(10 * sum(resolution_hours) / count(resolution_hours), 0) / 10 AS avg_res_hours
FROM support_cases
WHERE priority IS NOT NULL
GROUP BY priority
