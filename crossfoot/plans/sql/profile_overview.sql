SELECT 'transactions' AS domain_name, TIMESTAMP '2024-01-30 18:00' AS run_at, count(*) AS record_count
FROM incentive_transactions
UNION ALL
SELECT 'cases', TIMESTAMP '2024-01-30 18:00', count(*) FROM support_cases
