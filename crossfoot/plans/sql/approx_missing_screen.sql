SELECT transaction_id, 'NOT_IN_TARGET' AS issue_type, count(*) AS row_count
FROM edl_transactions ANTI JOIN reporting_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT transaction_id, 'PHANTOM_IN_TARGET', count(*)
FROM reporting_transactions ANTI JOIN edl_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY ALL
