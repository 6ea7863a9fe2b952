WITH today AS (FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2024-01-30 00:00')
SELECT status, count(*) AS record_count,
       round(10000 * record_count / (SELECT count(*) FROM today)) / 100 AS pct_of_total
FROM today
GROUP BY status
