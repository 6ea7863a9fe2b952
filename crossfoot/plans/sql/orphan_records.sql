SELECT transaction_id, partner_id, transaction_date, incentive_amount
FROM incentive_transactions ANTI JOIN partners USING (partner_id)
WHERE transaction_date >= TIMESTAMP '2024-01-29 18:00'
