WITH entries AS (
    SELECT load_date AS run_date, program_code, incentive_amount AS amount, true AS ours FROM edl_transactions
    UNION ALL
    SELECT report_date, program_code, incentive_amount, false FROM reporting_transactions
), runs(run, run_date) AS (
    VALUES (1, DATE '2024-01-29'), (2, DATE '2024-01-30'), (3, DATE '2024-01-30')
)
SELECT run_date, program_code,
       nullif(count(*) FILTER (ours), 0) AS source_count, nullif(count(*) FILTER (NOT ours), 0) AS target_count,
       source_count - target_count AS count_variance,
       (sum(amount) FILTER (ours))::DECIMAL(28, 2) AS source_total,
       (sum(amount) FILTER (NOT ours))::DECIMAL(28, 2) AS target_total,
       (source_total - target_total)::DECIMAL(28, 2) AS amount_variance,
       CASE WHEN program_code IS NULL OR target_count IS NULL THEN 'MISSING_IN_TARGET'
            WHEN source_count IS NULL THEN 'MISSING_IN_SOURCE'
            WHEN count_variance = 0 AND amount_variance = 0 THEN 'MATCHED'
            ELSE 'VARIANCE' END AS reconciliation_status
FROM entries JOIN runs USING (run_date)
GROUP BY run, run_date, program_code, if(program_code IS NULL, ours, NULL)
