WITH counts AS (
    SELECT program_code AS code, transaction_date::DATE AS day, count(*) AS n
    FROM incentive_transactions WHERE program_code IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT code AS program_code, DATE '2023-10-31' + unnest(range(92))::INT AS txn_date
    FROM (SELECT DISTINCT code FROM counts)
)
SELECT program_code, txn_date,
       coalesce(sum(n) FILTER (day = txn_date), 0)::BIGINT AS record_count,
       record_count - coalesce(sum(n) FILTER (day = txn_date - 1), 0)::BIGINT AS day_over_day_change,
       coalesce(sum(n) FILTER (txn_date - day IN (7, 14, 21, 28)), 0) / 4 AS expected_count,
       record_count < expected_count / 2 AS is_drop
FROM grid JOIN counts ON code = program_code
GROUP BY program_code, txn_date
