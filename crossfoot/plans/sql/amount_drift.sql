WITH claims AS (
    SELECT program_code, incentive_amount AS amount, year(transaction_date) = 2024 AS is_new
    FROM incentive_transactions
    WHERE program_code IS NOT NULL AND incentive_amount IS NOT NULL
      AND transaction_date::DATE BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
), passed AS (
    SELECT *,
           count(*) FILTER (NOT is_new) OVER upwards / nullif(count(*) FILTER (NOT is_new) OVER program, 0)
               AS old_share,
           count(*) FILTER (is_new) OVER upwards / nullif(count(*) FILTER (is_new) OVER program, 0) AS new_share
    FROM claims
    WINDOW program AS (PARTITION BY program_code), upwards AS (PARTITION BY program_code ORDER BY amount)
)
SELECT program_code, count(*) FILTER (NOT is_new) AS baseline_count, count(*) FILTER (is_new) AS current_count,
       avg(amount) FILTER (NOT is_new) AS baseline_mean, avg(amount) FILTER (is_new) AS current_mean,
       max(abs(old_share - new_share)) AS drift
FROM passed
GROUP BY program_code
HAVING drift IS NOT NULL
