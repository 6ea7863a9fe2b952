WITH claims AS (
    SELECT *, transaction_date::DATE AS day FROM incentive_transactions WHERE incentive_amount IS NOT NULL
), baselines AS (
    SELECT d.program_code, d.day, avg(incentive_amount) AS avg_amount, stddev_samp(incentive_amount) AS std_amount
    FROM (SELECT DISTINCT program_code, day FROM claims) d
    JOIN claims c ON c.program_code = d.program_code AND c.day BETWEEN (d.day - INTERVAL 3 MONTH)::DATE AND d.day
    GROUP BY ALL
    HAVING min(incentive_amount) < max(incentive_amount)
)
SELECT transaction_id, partner_id, program_code, transaction_date, incentive_amount, avg_amount, std_amount,
       (incentive_amount - avg_amount) / std_amount AS z_score
FROM claims JOIN baselines USING (program_code, day)
WHERE abs(z_score) > 3
