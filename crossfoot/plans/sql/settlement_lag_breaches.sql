WITH gaps AS (
    SELECT *, (settlement_date::DATE - transaction_date::DATE)::INT AS days_gap FROM incentive_transactions
)
SELECT transaction_id, partner_id, program_code, transaction_date, settlement_date, days_gap, incentive_amount, status
FROM gaps
WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00' AND status = 'PENDING' AND days_gap > 5
