SELECT table_name, partition_date, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
       sum(incentive_amount)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT 'incentive_transactions' AS table_name, transaction_date::DATE AS partition_date, transaction_id,
           incentive_amount
    FROM incentive_transactions
    UNION ALL SELECT 'edl_transactions', load_date, transaction_id, incentive_amount FROM edl_transactions
    UNION ALL SELECT 'reporting_transactions', report_date, transaction_id, incentive_amount FROM reporting_transactions
)
GROUP BY table_name, partition_date
