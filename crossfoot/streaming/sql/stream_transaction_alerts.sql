WITH baselines AS (
    SELECT program_code, avg(incentive_amount) AS centre, stddev_samp(incentive_amount) AS spread
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00'
    GROUP BY ALL HAVING min(incentive_amount) < max(incentive_amount)
), alerts AS (
    SELECT 'ORPHAN' AS alert, * FROM incentive_transactions ANTI JOIN partners USING (partner_id)
    UNION ALL
    SELECT 'OUTLIER', t.* FROM incentive_transactions t JOIN baselines USING (program_code)
    WHERE abs(incentive_amount - centre) > 3 * spread
    UNION ALL
    SELECT 'LATE_SETTLEMENT', * FROM incentive_transactions
    WHERE status = 'PENDING' AND settlement_date::DATE - transaction_date::DATE > 5
)
SELECT alert, transaction_id, partner_id, program_code, transaction_date, incentive_amount FROM alerts
