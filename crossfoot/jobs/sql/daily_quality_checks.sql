WITH today AS (
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2024-01-30 00:00'
), recent AS (
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2024-01-29 18:00'
), bookings AS (
    SELECT count(*) AS n FROM incentive_transactions GROUP BY transaction_id, partner_id, transaction_date
), baselines AS (
    SELECT program_code, avg(incentive_amount) AS centre, stddev_samp(incentive_amount) AS spread
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00'
    GROUP BY ALL HAVING min(incentive_amount) < max(incentive_amount)
), days AS (
    SELECT transaction_date::DATE AS day, count(*) AS n, n < lag(n) OVER (ORDER BY day) AS fell
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2024-01-16 18:00' GROUP BY day
)
SELECT 'nulls' AS check_name, count(*) AS rows_checked,
       5 * count(*) - count(partner_id) - count(transaction_date) - count(incentive_amount) - count(program_code)
           - count(status) AS findings
FROM today
UNION ALL SELECT 'statuses', count(*), count(DISTINCT [status]) FROM today
UNION ALL SELECT 'duplicates', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1) FROM bookings
UNION ALL SELECT 'orphans', count(*), (SELECT count(*) FROM recent ANTI JOIN partners USING (partner_id)) FROM recent
UNION ALL SELECT 'outliers', count(*), count(*) FILTER (abs(incentive_amount - centre) > 3 * spread)
          FROM recent LEFT JOIN baselines USING (program_code)
UNION ALL SELECT 'volume', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (fell) FROM days
