WITH facts AS (
    SELECT *, incentive_amount AS amount, year(transaction_date)::INT AS txn_year,
           month(transaction_date)::INT AS txn_month, monthname(transaction_date) AS txn_month_name
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
)
SELECT program_code, txn_year, txn_month, txn_month_name, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_incentive, avg(amount) AS avg_incentive,
       count(DISTINCT partner_id) AS active_partners,
       sum(if(status = 'SETTLED', amount, 0))::DECIMAL(28, 2) AS settled_amount,
       sum(if(status = 'PENDING', amount, 0))::DECIMAL(28, 2) AS pending_amount,
       count(*) FILTER (status = 'ERROR') AS error_count
FROM facts
GROUP BY ALL
