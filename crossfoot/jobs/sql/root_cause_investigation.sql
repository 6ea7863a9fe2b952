WITH recent AS (
    SELECT *, settlement_date::DATE - transaction_date::DATE AS gap
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00'
)
SELECT 'lag_breaches' AS report, 'ALL' AS item, count(*) AS row_count, max(gap) AS worst
FROM recent WHERE status = 'PENDING' AND gap > 5
UNION ALL
SELECT 'lag_by_program', program_code, count(*) FILTER (gap > 5), max(gap) FROM recent GROUP BY ALL
UNION ALL
SELECT 'eligibility',
       if(eligibility_start_date::TIMESTAMP > transaction_date, 'BEFORE_ELIGIBILITY',
          if(eligibility_end_date::TIMESTAMP < transaction_date, 'AFTER_ELIGIBILITY', 'IN_SCOPE')),
       count(*), NULL
FROM recent JOIN partners USING (partner_id) WHERE status = 'PENDING' GROUP BY ALL
UNION ALL
SELECT 'load_delay', source_system, count(*),
       max(date_sub('minute', date_trunc('minute', expected_load_time), date_trunc('minute', load_timestamp)))
FROM edl_load_log
WHERE source_system IN ('INCENTIVES', 'SETTLEMENTS') AND load_timestamp >= TIMESTAMP '2024-01-23 18:00' GROUP BY ALL
