WITH claims AS (
    SELECT program_code, transaction_date::DATE AS booked, settlement_date::DATE AS settled,
           count(*) AS n, sum(incentive_amount) AS amount
    FROM incentive_transactions
    WHERE status IN ('SETTLED', 'PENDING') AND transaction_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT program_code, DATE '2022-01-31' + unnest(range(730))::INT AS balance_date
    FROM (SELECT DISTINCT program_code FROM claims)
)
SELECT d.program_code, balance_date,
       coalesce(sum(n), 0)::BIGINT AS open_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS open_amount,
       coalesce(sum(n) FILTER (balance_date - booked > 5), 0)::BIGINT AS overdue_count,
       coalesce(sum(amount) FILTER (balance_date - booked > 5), 0)::DECIMAL(28, 2) AS overdue_amount
FROM days d
LEFT JOIN claims c
  ON c.program_code IS NOT DISTINCT FROM d.program_code
 AND booked <= balance_date AND coalesce(settled, DATE 'infinity') > balance_date
GROUP BY ALL
