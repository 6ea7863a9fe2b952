WITH paid AS (
    SELECT t.*,
           (SELECT NOT bool_or(coalesce(t.transaction_date >= eligibility_start_date::TIMESTAMP, true)
                               AND coalesce(t.transaction_date <= eligibility_end_date::TIMESTAMP, true))
            FROM partners p WHERE p.partner_id = t.partner_id) AS outside_partner,
           (SELECT NOT bool_or(coalesce(t.transaction_date >= start_date::TIMESTAMP, true)
                               AND coalesce(t.transaction_date <= end_date::TIMESTAMP, true))
            FROM programs g WHERE g.program_code = t.program_code) AS outside_program
    FROM incentive_transactions t
    WHERE status = 'SETTLED' AND transaction_date IS NOT NULL
)
SELECT partner_id, program_code,
       count(*) FILTER (outside_partner) AS outside_partner_count,
       count(*) FILTER (outside_program) AS outside_program_count,
       count(*) AS payout_count,
       coalesce(sum(incentive_amount), 0)::DECIMAL(28, 2) AS payout_amount,
       max(transaction_date) AS last_payout_date
FROM paid
WHERE outside_partner OR outside_program
GROUP BY ALL
