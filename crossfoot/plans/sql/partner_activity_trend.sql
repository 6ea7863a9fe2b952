WITH activity AS (
    SELECT DISTINCT program_code, partner_id, date_trunc('month', transaction_date)::DATE AS month_start
    FROM incentive_transactions
    WHERE program_code IS NOT NULL AND partner_id IS NOT NULL AND transaction_date IS NOT NULL
), this_month AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY program_code, partner_id) AS is_first FROM activity
), last_month AS (
    SELECT program_code, partner_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM activity
)
SELECT program_code, month_start, count(is_first) AS active_partners, count(*) FILTER (is_first) AS new_partners,
       count(is_first) FILTER (was_active) AS retained_partners,
       active_partners - new_partners - retained_partners AS returning_partners,
       count(*) FILTER (is_first IS NULL) AS lapsed_partners
FROM this_month FULL JOIN last_month USING (program_code, partner_id, month_start)
WHERE month_start <= DATE '2024-01-01'
GROUP BY program_code, month_start
