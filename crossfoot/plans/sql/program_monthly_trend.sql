WITH months AS (
    SELECT program_code, date_trunc('month', transaction_date)::DATE AS month, count(*) AS n,
           sum(incentive_amount) AS amount
    FROM incentive_transactions WHERE program_code IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT program_code,
           unnest(generate_series(DATE '2022-02-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT program_code FROM months)
), pairs AS (
    SELECT *, date_diff('month', month, month_start) AS ago FROM grid JOIN months USING (program_code)
)
SELECT program_code, month_start, coalesce(sum(n) FILTER (ago = 0), 0)::BIGINT AS transaction_count,
       coalesce(sum(amount) FILTER (ago = 0), 0)::DECIMAL(28, 2) AS total_incentive,
       coalesce(sum(amount) FILTER (ago = 1), 0)::DECIMAL(28, 2) AS prev_month_total,
       coalesce(sum(amount) FILTER (ago = 12), 0)::DECIMAL(28, 2) AS prev_year_total,
       coalesce(sum(amount) FILTER (ago >= 0 AND year(month) = year(month_start)), 0)::DECIMAL(28, 2)
           AS year_to_date_total,
       round(1000000 * (total_incentive - prev_month_total) / nullif(100 * abs(prev_month_total), 0)) / 100
           AS change_pct
FROM pairs
GROUP BY program_code, month_start
