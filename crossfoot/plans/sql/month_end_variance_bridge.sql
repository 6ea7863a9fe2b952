WITH entries AS (
    SELECT transaction_id, program_code, load_date AS day, 1 AS ours, 0 AS theirs,
           coalesce(incentive_amount, 0) AS amount
    FROM edl_transactions
    UNION ALL
    SELECT transaction_id, program_code, report_date, 0, 1, coalesce(incentive_amount, 0) FROM reporting_transactions
), ids AS (
    SELECT date_trunc('month', day)::DATE AS month_start, program_code,
           sum(if(ours = 1, amount, 0)) AS sent, sum(if(theirs = 1, amount, 0)) AS held, sent - held AS apart,
           CASE WHEN transaction_id IS NULL THEN 'unkeyed'
                WHEN NOT EXISTS (FROM reporting_transactions r WHERE r.transaction_id = e.transaction_id) THEN 'missing'
                WHEN NOT EXISTS (FROM edl_transactions l WHERE l.transaction_id = e.transaction_id) THEN 'phantom'
                WHEN sum(ours) = 0 OR sum(theirs) = 0 THEN 'moved'
                WHEN sum(ours) <> sum(theirs) THEN 'repeated'
                ELSE 'changed' END AS cause
    FROM entries e WHERE day IS NOT NULL GROUP BY month_start, program_code, transaction_id
)
SELECT month_start, program_code, sum(sent)::DECIMAL(28, 2) AS source_total, sum(held)::DECIMAL(28, 2) AS target_total,
       sum(if(cause = 'unkeyed', apart, 0))::DECIMAL(28, 2) AS unkeyed_amount,
       sum(if(cause = 'missing', apart, 0))::DECIMAL(28, 2) AS missing_amount,
       sum(if(cause = 'phantom', apart, 0))::DECIMAL(28, 2) AS phantom_amount,
       sum(if(cause = 'moved', apart, 0))::DECIMAL(28, 2) AS moved_amount,
       sum(if(cause = 'repeated', apart, 0))::DECIMAL(28, 2) AS repeated_amount,
       sum(if(cause = 'changed', apart, 0))::DECIMAL(28, 2) AS changed_amount
FROM ids
GROUP BY ALL
