SELECT priority,
       (SELECT round_even(1000 * count(*) FILTER (resolution_hours > hours) / nullif(count(*), 0), 0) / 10
        FROM support_cases c WHERE c.priority = limits.priority) AS breach_pct
FROM (VALUES ('P1', 4), ('P2', 24), ('P3', 72)) limits(priority, hours)
