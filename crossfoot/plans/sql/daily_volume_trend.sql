WITH days AS (
    SELECT transaction_date::DATE AS load_date, count(*) AS record_count,
           sum(incentive_amount)::DECIMAL(28, 2) AS total_incentive_amount
    FROM incentive_transactions
    WHERE transaction_date >= TIMESTAMP '2024-01-16 18:00'
    GROUP BY ALL
)
SELECT d.*, earlier.record_count AS prev_day_count, d.record_count - earlier.record_count AS day_over_day_change
FROM days d ASOF LEFT JOIN days earlier ON d.load_date > earlier.load_date
