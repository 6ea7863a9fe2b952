WITH attempts AS (
    FROM edl_load_log WHERE source_system IN ('INCENTIVES', 'SETTLEMENTS') AND load_timestamp IS NOT NULL
), outages AS (
    SELECT f.source_system, min(f.load_timestamp) AS outage_start, s.load_timestamp AS outage_end,
           count(*) AS failed_attempts
    FROM (FROM attempts WHERE status = 'FAILED') f
    ASOF LEFT JOIN (FROM attempts WHERE status = 'SUCCESS') s
      ON f.source_system = s.source_system AND f.load_timestamp < s.load_timestamp
    GROUP BY ALL
)
SELECT source_system, outage_start, outage_end, failed_attempts,
       count(transaction_date) AS transaction_count,
       coalesce(sum(incentive_amount), 0)::DECIMAL(28, 2) AS total_incentive,
       count(*) FILTER (settlement_date::DATE - transaction_date::DATE > 5) AS breach_count
FROM outages
LEFT JOIN incentive_transactions
  ON transaction_date >= outage_start AND transaction_date < coalesce(outage_end, TIMESTAMP 'infinity')
GROUP BY ALL
