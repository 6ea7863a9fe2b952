WITH late AS (
    SELECT t.*,
           (settlement_date::DATE - transaction_date::DATE)::INT AS days_gap,
           (SELECT min(load_date) FROM edl_transactions e WHERE e.transaction_id = t.transaction_id) AS first_load_date
    FROM incentive_transactions t
    WHERE status = 'PENDING' AND transaction_date >= TIMESTAMP '2023-10-30 18:00' AND days_gap > 5
)
SELECT transaction_id, partner_id, program_code, transaction_date, incentive_amount, days_gap, first_load_date,
       CASE WHEN NOT EXISTS (FROM partners p WHERE p.partner_id = late.partner_id) THEN 'UNKNOWN_PARTNER'
            WHEN NOT EXISTS (
                FROM partners p
                WHERE p.partner_id = late.partner_id
                  AND coalesce(transaction_date >= eligibility_start_date::TIMESTAMP, true)
                  AND coalesce(transaction_date <= eligibility_end_date::TIMESTAMP, true)
            ) THEN 'ELIGIBILITY'
            WHEN first_load_date IS NULL THEN 'NOT_LOADED'
            WHEN settlement_date::DATE - first_load_date <= 5 THEN 'LATE_ARRIVAL'
            ELSE 'PROCESSING' END AS cause
FROM late
