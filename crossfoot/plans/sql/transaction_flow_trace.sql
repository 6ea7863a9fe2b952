WITH ledger AS (
    SELECT transaction_id, count(*) AS booked_n, min(transaction_date)::DATE AS booked_date
    FROM incentive_transactions GROUP BY ALL
), lake AS (
    SELECT transaction_id, count(*) AS loaded_n, min(load_date) AS loaded FROM edl_transactions GROUP BY ALL
), reporting AS (
    SELECT transaction_id, count(*) AS reported_n, min(report_date) AS reported FROM reporting_transactions GROUP BY ALL
)
SELECT transaction_id, coalesce(booked_n, 0) AS ledger_rows, coalesce(loaded_n, 0) AS lake_rows,
       coalesce(reported_n, 0) AS reporting_rows, booked_date,
       (loaded - booked_date)::INT AS days_to_load, (reported - loaded)::INT AS days_to_report,
       CASE concat(sign(ledger_rows), sign(lake_rows), sign(reporting_rows))
            WHEN '111' THEN 'COMPLETE' WHEN '110' THEN 'NOT_REPORTED' WHEN '101' THEN 'BYPASSED_LAKE'
            WHEN '100' THEN 'NOT_LOADED' WHEN '001' THEN 'PHANTOM_IN_TARGET' ELSE 'NOT_IN_LEDGER' END AS flow_status
FROM ledger FULL JOIN lake USING (transaction_id) FULL JOIN reporting USING (transaction_id)
WHERE transaction_id IS NOT NULL
