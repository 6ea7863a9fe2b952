SELECT transaction_id, count(*) AS row_count, count(DISTINCT t) AS version_count,
       concat_ws(',',
           if(count(DISTINCT [partner_id]) > 1, 'partner_id', NULL),
           if(count(DISTINCT [program_code]) > 1, 'program_code', NULL),
           if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
           if(count(DISTINCT [settlement_date]) > 1, 'settlement_date', NULL),
           if(count(DISTINCT [incentive_amount]) > 1, 'incentive_amount', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL)) AS conflicting_columns,
       (max(incentive_amount)::DECIMAL(19, 2) - min(incentive_amount))::DECIMAL(19, 2) AS amount_spread
FROM incentive_transactions t
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING version_count > 1
