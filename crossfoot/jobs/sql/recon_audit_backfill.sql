WITH ours AS (
    SELECT load_date, program_code, count(*) AS source_count, sum(incentive_amount)::DECIMAL(28, 2) AS source_total
    FROM edl_transactions WHERE load_date <= DATE '2024-01-30' GROUP BY ALL
), theirs AS (
    SELECT report_date, program_code, count(*) AS target_count, sum(incentive_amount)::DECIMAL(28, 2) AS target_total
    FROM reporting_transactions WHERE report_date <= DATE '2024-01-30' GROUP BY ALL
)
SELECT coalesce(load_date, report_date) AS run_date, coalesce(ours.program_code, theirs.program_code) AS program_code,
       source_count, target_count, source_count - target_count AS count_variance,
       source_total, target_total, (source_total - target_total)::DECIMAL(28, 2) AS amount_variance,
       CASE WHEN target_count IS NULL THEN 'MISSING_IN_TARGET'
            WHEN source_count IS NULL THEN 'MISSING_IN_SOURCE'
            WHEN count_variance = 0 AND source_total IS NOT DISTINCT FROM target_total THEN 'MATCHED'
            ELSE 'VARIANCE' END AS reconciliation_status
FROM ours FULL JOIN theirs ON load_date = report_date AND ours.program_code IS NOT DISTINCT FROM theirs.program_code
