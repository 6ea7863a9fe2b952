SELECT domain, category, count(*) AS record_count
FROM (
    SELECT 'transactions' AS domain, program_code AS category FROM incentive_transactions
    UNION ALL
    SELECT 'cases', case_type FROM support_cases
)
WHERE category IS NOT NULL
GROUP BY ALL
