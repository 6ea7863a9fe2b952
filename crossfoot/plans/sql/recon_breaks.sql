WITH loaded AS (
    SELECT transaction_id, partner_id, program_code, incentive_amount AS source_amount, status AS source_status
    FROM edl_transactions WHERE load_date = DATE '2024-01-30'
), reported AS (
    SELECT transaction_id, incentive_amount AS target_amount, status AS target_status FROM reporting_transactions
), breaks AS (
    SELECT *, 'NOT_IN_TARGET' AS break_type FROM loaded ANTI JOIN reported USING (transaction_id)
    UNION ALL BY NAME
    SELECT *, if(source_amount <> target_amount, 'AMOUNT_MISMATCH', 'STATUS_MISMATCH') AS break_type
    FROM loaded JOIN reported USING (transaction_id)
    WHERE source_amount <> target_amount OR source_status <> target_status
)
SELECT transaction_id, partner_id, program_code, source_amount, target_amount,
       (source_amount::DECIMAL(19, 2) - target_amount)::DECIMAL(19, 2) AS amount_difference,
       source_status, target_status, break_type
FROM breaks
