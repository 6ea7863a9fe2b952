WITH gaps AS (
    SELECT program_code, settlement_date::DATE - transaction_date::DATE AS gap
    FROM incentive_transactions
    WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00'
)
SELECT program_code,
       count(*) AS total_transactions,
       count(*) FILTER (gap > 5) AS breach_count,
       round(10000 * breach_count / total_transactions) / 100 AS breach_pct,
       (sum(gap) // count(gap))::INT AS avg_gap_days,
       max(gap)::INT AS max_gap_days
FROM gaps
GROUP BY program_code
