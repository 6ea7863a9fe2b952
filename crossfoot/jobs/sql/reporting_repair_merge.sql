WITH winners AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM edl_transactions WHERE load_date = DATE '2024-01-30' AND transaction_id IS NOT NULL
    ORDER BY incentive_amount DESC NULLS LAST, status DESC NULLS LAST, partner_id DESC NULLS LAST,
             program_code DESC NULLS LAST
)
SELECT * FROM reporting_transactions r ANTI JOIN winners USING (transaction_id)
WHERE report_date IS DISTINCT FROM DATE '2024-01-30'
   OR EXISTS (FROM edl_transactions l WHERE l.transaction_id = r.transaction_id)
UNION ALL
FROM winners
