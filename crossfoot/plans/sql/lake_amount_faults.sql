WITH booked AS (
    SELECT DISTINCT transaction_id, incentive_amount AS ledger_amount
    FROM incentive_transactions WHERE incentive_amount IS NOT NULL
)
SELECT transaction_id, ledger_amount, min(incentive_amount) AS least_loaded, max(incentive_amount) AS greatest_loaded,
       CASE WHEN bool_or(incentive_amount = trunc(ledger_amount)) THEN 'CENTS_CUT'
            WHEN count(incentive_amount) = 0 THEN 'AMOUNT_LOST'
            ELSE 'ALTERED' END AS fault
FROM booked JOIN edl_transactions USING (transaction_id)
GROUP BY transaction_id, ledger_amount
HAVING count(*) FILTER (incentive_amount = ledger_amount) = 0
