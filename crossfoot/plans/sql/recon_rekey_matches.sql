WITH missing AS (
    FROM edl_transactions ANTI JOIN reporting_transactions USING (transaction_id) WHERE transaction_id IS NOT NULL
), phantom AS (
    FROM reporting_transactions ANTI JOIN edl_transactions USING (transaction_id) WHERE transaction_id IS NOT NULL
), pairs AS (
    SELECT m.transaction_id AS source_id, p.transaction_id AS target_id, min(report_date - load_date)::INT AS days_apart
    FROM missing m JOIN phantom p USING (partner_id, program_code, incentive_amount)
    WHERE report_date - load_date BETWEEN 0 AND 3
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY source_id) = 1 AND count(*) OVER (PARTITION BY target_id) = 1 AS unambiguous
FROM pairs
