WITH entries AS (
    SELECT 'SOURCE' AS side, transaction_id, program_code, incentive_amount, status, load_date AS day
    FROM edl_transactions
    UNION ALL
    SELECT 'TARGET', transaction_id, program_code, incentive_amount, status, report_date FROM reporting_transactions
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, transaction_id, program_code, incentive_amount, status
                                 ORDER BY day NULLS FIRST) AS turn
    FROM entries
), left_over AS (
    SELECT *, DATE '2024-01-30' - day AS age FROM numbered
    QUALIFY count(*) OVER (PARTITION BY transaction_id, program_code, incentive_amount, status, turn) = 1
)
SELECT program_code, side,
       CASE WHEN age >= 15 THEN '15+' WHEN age >= 8 THEN '8-14' WHEN age >= 4 THEN '4-7'
            WHEN age IS NOT NULL THEN '0-3' ELSE 'unknown' END AS age_bucket,
       count(*) AS open_rows, coalesce(sum(incentive_amount), 0)::DECIMAL(28, 2) AS open_amount, min(day) AS oldest_date
FROM left_over
GROUP BY ALL
