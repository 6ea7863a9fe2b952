WITH judged AS (
    SELECT transaction_date::DATE AS txn_date,
           partner_id IS NULL OR transaction_date IS NULL OR incentive_amount IS NULL OR program_code IS NULL
               OR status IS NULL AS has_null,
           count(*) OVER (PARTITION BY transaction_id, partner_id, transaction_date) > 1 AS repeated,
           NOT EXISTS (FROM partners p WHERE p.partner_id = t.partner_id) AS orphaned
    FROM incentive_transactions t
)
SELECT txn_date, count(*) AS total_records, count(*) FILTER (has_null) AS null_records,
       count(*) FILTER (repeated) AS duplicate_records, count(*) FILTER (orphaned) AS orphan_records,
       count(*) FILTER (NOT (has_null OR repeated OR orphaned)) AS clean_records,
       round(10000 * clean_records / total_records) / 100 AS clean_pct
FROM judged
GROUP BY txn_date
