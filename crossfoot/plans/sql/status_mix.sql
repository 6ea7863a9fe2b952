SELECT status, count(*) AS record_count,
       round_even(1000 * record_count / (SELECT count(status) FROM incentive_transactions), 0) / 10 AS share_pct
FROM incentive_transactions
WHERE status IS NOT NULL
GROUP BY status
