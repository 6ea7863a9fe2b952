WITH scored AS (
    SELECT *, avg(incentive_amount) OVER program AS avg_amount,
           stddev_samp(incentive_amount) OVER program AS std_amount,
           min(incentive_amount) OVER program < max(incentive_amount) OVER program AS varies,
           (incentive_amount - avg_amount) / if(varies, std_amount, NULL) AS z
    FROM incentive_transactions
    WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00' AND program_code IS NOT NULL
    WINDOW program AS (PARTITION BY program_code)
)
SELECT transaction_id, partner_id, program_code, incentive_amount, avg_amount, std_amount, round(z, 2) AS z_score
FROM scored
WHERE transaction_date >= TIMESTAMP '2024-01-29 18:00' AND abs(z) > 3
