WITH months AS (
    SELECT program_code, year(transaction_date)::INT AS txn_year, month(transaction_date)::INT AS txn_month,
           sum(incentive_amount)::DECIMAL(28, 2) AS total_incentive
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00' GROUP BY ALL
)
SELECT months.*, budget_amount AS program_budget,
       round(1000000 * total_incentive / nullif(100 * budget_amount::DECIMAL(28, 2), 0)) / 100 AS budget_utilization_pct
FROM months LEFT JOIN programs USING (program_code)
