SELECT *, CASE priority WHEN 'P1' THEN 4 WHEN 'P2' THEN 24 WHEN 'P3' THEN 72 END AS sla_threshold,
       if(resolution_hours > sla_threshold, 'SLA_BREACH', 'WITHIN_SLA') AS sla_status
FROM support_cases
