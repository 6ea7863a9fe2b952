WITH judged AS (
    SELECT *, concat_ws(',',
        if(partner_id IS NULL OR transaction_date IS NULL OR incentive_amount IS NULL OR program_code IS NULL
           OR status IS NULL, 'NULL_FIELD', NULL),
        if(count(*) OVER (PARTITION BY transaction_id, partner_id, transaction_date) > 1, 'DUPLICATE', NULL),
        if(NOT EXISTS (FROM partners p WHERE p.partner_id = t.partner_id), 'ORPHAN', NULL),
        if(program_code IS NOT NULL AND NOT EXISTS (FROM programs g WHERE g.program_code = t.program_code),
           'UNKNOWN_PROGRAM', NULL),
        if(incentive_amount < 0, 'NEGATIVE_AMOUNT', NULL),
        if(status NOT IN ('SETTLED', 'PENDING', 'ERROR', 'CANCELLED'), 'UNEXPECTED_STATUS', NULL)) AS reasons
    FROM incentive_transactions t
)
FROM judged WHERE reasons <> ''
