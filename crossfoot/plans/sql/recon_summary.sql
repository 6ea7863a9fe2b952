WITH entries AS (
    SELECT program_code, incentive_amount AS amount, true AS ours
    FROM edl_transactions WHERE load_date = DATE '2024-01-30'
    UNION ALL
    SELECT program_code, incentive_amount, false FROM reporting_transactions WHERE report_date = DATE '2024-01-30'
)
SELECT program_code,
       nullif(count(*) FILTER (ours), 0) AS source_count, nullif(count(*) FILTER (NOT ours), 0) AS target_count,
       source_count - target_count AS count_variance,
       (sum(amount) FILTER (ours))::DECIMAL(28, 2) AS source_total,
       (sum(amount) FILTER (NOT ours))::DECIMAL(28, 2) AS target_total,
       (source_total - target_total)::DECIMAL(28, 2) AS amount_variance,
       CASE WHEN program_code IS NULL OR target_count IS NULL THEN 'MISSING_IN_TARGET'
            WHEN source_count IS NULL THEN 'MISSING_IN_SOURCE'
            WHEN count_variance = 0 AND amount_variance = 0 THEN 'MATCHED'
            ELSE 'VARIANCE' END AS reconciliation_status
FROM entries
GROUP BY program_code, if(program_code IS NULL, ours, NULL)
