WITH ours AS (
    SELECT transaction_id, count(*) AS n, sum(incentive_amount) AS total FROM edl_transactions GROUP BY ALL
), theirs AS (
    SELECT transaction_id, count(*) AS n, sum(incentive_amount) AS total FROM reporting_transactions GROUP BY ALL
)
SELECT transaction_id, coalesce(ours.n, 0) AS source_count, coalesce(theirs.n, 0) AS target_count,
       coalesce(ours.total, 0)::DECIMAL(28, 2) AS source_total,
       coalesce(theirs.total, 0)::DECIMAL(28, 2) AS target_total,
       CASE WHEN target_count = 0 THEN 'NOT_IN_TARGET' WHEN source_count = 0 THEN 'PHANTOM_IN_TARGET'
            WHEN source_count <> target_count THEN 'COUNT_MISMATCH'
            WHEN source_total <> target_total THEN 'AMOUNT_MISMATCH' END AS break_type
FROM ours FULL JOIN theirs USING (transaction_id)
WHERE transaction_id IS NOT NULL AND break_type IS NOT NULL
