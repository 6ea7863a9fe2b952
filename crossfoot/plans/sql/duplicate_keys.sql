SELECT transaction_id, partner_id, transaction_date, count(*) AS duplicate_count
FROM incentive_transactions
GROUP BY ALL
HAVING duplicate_count > 1
