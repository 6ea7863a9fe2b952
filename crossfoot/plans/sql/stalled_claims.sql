SELECT * EXCLUDE (status), (DATE '2024-01-30' - transaction_date::DATE)::INT AS days_pending,
       CASE WHEN EXISTS (FROM incentive_transactions s
                         WHERE s.transaction_id = t.transaction_id AND s.status = 'SETTLED') THEN 'SUPERSEDED'
            WHEN settlement_date IS NULL THEN 'UNSCHEDULED'
            ELSE 'PAST_DUE' END AS stall
FROM incentive_transactions t
WHERE status = 'PENDING' AND days_pending > 5
  AND (stall = 'SUPERSEDED' OR coalesce(settlement_date < TIMESTAMP '2024-01-30 18:00', true))
