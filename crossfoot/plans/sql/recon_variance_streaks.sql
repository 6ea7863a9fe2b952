WITH entries AS (
    SELECT program_code, load_date AS day, 1 AS n, coalesce(incentive_amount, 0) AS amount FROM edl_transactions
    UNION ALL
    SELECT program_code, report_date, -1, -coalesce(incentive_amount, 0) FROM reporting_transactions
), days AS (
    SELECT program_code, day, sum(n) AS rows_apart, sum(amount) AS amount_apart,
           rows_apart = 0 AND amount_apart = 0 AS even
    FROM entries WHERE program_code IS NOT NULL AND day IS NOT NULL GROUP BY program_code, day
), uneven AS (
    SELECT *, (SELECT min(day) FROM days m WHERE m.even AND m.program_code = d.program_code AND m.day > d.day) AS ended
    FROM days d WHERE NOT even
)
SELECT program_code, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       sum(rows_apart)::BIGINT AS net_count_variance, sum(amount_apart)::DECIMAL(28, 2) AS net_amount_variance,
       ended IS NULL AS still_open
FROM uneven
GROUP BY program_code, ended
