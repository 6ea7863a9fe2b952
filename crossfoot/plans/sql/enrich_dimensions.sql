SELECT t.*, year(transaction_date)::INT AS txn_year, month(transaction_date)::INT AS txn_month,
       monthname(transaction_date) AS txn_month_name, quarter(transaction_date)::INT AS txn_quarter,
       transaction_date::DATE - dayofweek(transaction_date)::INT AS week_start,
       (settlement_date::DATE - transaction_date::DATE)::INT AS days_to_settle,
       partner_name, partner_tier, region, country, partner_type, program_name, program_type,
       budget_amount AS program_budget
FROM incentive_transactions t
LEFT JOIN (FROM partners WHERE active_flag = 1) USING (partner_id)
LEFT JOIN programs USING (program_code)
WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
