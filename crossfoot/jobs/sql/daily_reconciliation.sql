WITH loaded AS (
    FROM edl_transactions WHERE load_date = DATE '2024-01-30'
), reported AS (
    FROM reporting_transactions WHERE report_date = DATE '2024-01-30'
), programs_compared AS (
    SELECT CASE WHEN program_code IS NULL OR t.n IS NULL THEN 'MISSING_IN_TARGET'
                WHEN s.n IS NULL THEN 'MISSING_IN_SOURCE'
                WHEN s.n = t.n AND s.total = t.total THEN 'MATCHED' ELSE 'VARIANCE' END AS finding
    FROM (SELECT program_code, count(*) AS n, sum(incentive_amount) AS total FROM loaded GROUP BY ALL) s
    FULL JOIN (SELECT program_code, count(*) AS n, sum(incentive_amount) AS total FROM reported GROUP BY ALL) t
    USING (program_code)
), findings AS (
    SELECT unnest(['summary', 'audit']) AS report, finding FROM programs_compared
    UNION ALL
    SELECT 'breaks', 'NOT_IN_TARGET' FROM loaded ANTI JOIN reporting_transactions USING (transaction_id)
    UNION ALL
    SELECT 'breaks', if(s.incentive_amount <> t.incentive_amount, 'AMOUNT_MISMATCH',
                        if(s.status <> t.status, 'STATUS_MISMATCH', NULL))
    FROM loaded s JOIN reporting_transactions t USING (transaction_id)
    UNION ALL
    SELECT 'phantoms', 'PHANTOM_IN_TARGET' FROM reported ANTI JOIN edl_transactions USING (transaction_id)
)
SELECT report, finding, count(*) AS row_count FROM findings WHERE finding IS NOT NULL GROUP BY ALL
