SELECT * EXCLUDE (status), 'PHANTOM_IN_TARGET' AS issue_type
FROM reporting_transactions ANTI JOIN edl_transactions USING (transaction_id)
WHERE report_date = DATE '2024-01-30'
