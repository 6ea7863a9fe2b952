WITH facts AS (
    SELECT *, transaction_date::DATE AS day, (settlement_date::DATE - day)::INT AS gap,
           if(program_code IS NULL, NULL, {
               n: count(*) OVER month, total: (sum(incentive_amount) OVER month)::DECIMAL(28, 2),
               partners: count(DISTINCT partner_id) OVER month, errors: count(*) FILTER (status = 'ERROR') OVER month
           }) AS monthly
    FROM incentive_transactions
    WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
    WINDOW month AS (PARTITION BY program_code, date_trunc('month', transaction_date))
)
SELECT transaction_id, transaction_date, year(day)::INT AS txn_year, month(day)::INT AS txn_month,
       monthname(day) AS txn_month_name, quarter(day)::INT AS txn_quarter, day - dayofweek(day)::INT AS week_start,
       partner_id, partner_name, partner_tier, region, country, partner_type,
       program_code, program_name, program_type, budget_amount AS program_budget,
       incentive_amount, status, gap AS days_to_settle,
       CASE WHEN gap <= 3 THEN 'On-Time' WHEN gap <= 7 THEN 'Slight Delay' WHEN gap <= 14 THEN 'Delayed'
            ELSE 'Critical Delay' END AS settlement_tier,
       monthly.n AS monthly_txn_count, monthly.total AS monthly_total_incentive,
       monthly.partners AS monthly_active_partners, monthly.errors AS monthly_error_count,
       round(1000000 * monthly.total / nullif(100 * budget_amount::DECIMAL(28, 2), 0)) / 100 AS budget_utilization_pct
FROM facts
LEFT JOIN (FROM partners WHERE active_flag = 1) USING (partner_id)
LEFT JOIN programs USING (program_code)
