SELECT count(*) AS total_cases,
       count(*) FILTER (resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]) AS sla_breaches,
       round_even(1000 * sla_breaches / nullif(total_cases, 0), 0) / 10 AS breach_pct
FROM support_cases
