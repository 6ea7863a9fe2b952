WITH scored AS (
    SELECT incentive_amount AS amount, (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS z
    FROM incentive_transactions
)
SELECT round_even(100 * sum(amount) / count(amount), 0) / 100 AS mean_value,
       round_even(100 * stddev_samp(amount), 0) / 100 AS std_value,
       count(*) FILTER (abs(round_even(100 * z, 0)) > 300) AS anomaly_count
FROM scored
