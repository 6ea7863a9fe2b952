WITH loads AS (
    SELECT DISTINCT ON (load_timestamp) load_id, load_timestamp
    FROM edl_load_log
    WHERE source_system = 'INCENTIVES' AND status = 'SUCCESS' AND load_timestamp IS NOT NULL
    ORDER BY load_timestamp, load_id NULLS LAST
)
SELECT transaction_id, partner_id, transaction_date, load_id, load_timestamp,
       date_diff('minute', transaction_date, load_timestamp) AS wait_minutes
FROM incentive_transactions ASOF LEFT JOIN loads ON transaction_date <= load_timestamp
WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00'
