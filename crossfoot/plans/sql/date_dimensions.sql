SELECT *, year(transaction_date)::INT AS txn_year, month(transaction_date)::INT AS txn_month,
       monthname(transaction_date) AS txn_month_name, quarter(transaction_date)::INT AS txn_quarter,
       transaction_date::DATE - dayofweek(transaction_date)::INT AS week_start,
       (settlement_date::DATE - transaction_date::DATE)::INT AS days_to_settle
FROM incentive_transactions
WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
