WITH centred AS (
    SELECT *, median(incentive_amount::DECIMAL(24, 4)) OVER (PARTITION BY program_code) AS centre
    FROM incentive_transactions
    WHERE program_code IS NOT NULL AND incentive_amount IS NOT NULL
), scaled AS (
    SELECT *, median(abs(incentive_amount - centre)) OVER (PARTITION BY program_code) AS spread FROM centred
)
SELECT transaction_id, partner_id, program_code, incentive_amount,
       centre::DOUBLE AS median_amount, spread::DOUBLE AS median_deviation,
       (incentive_amount - centre) / (1.4826 * nullif(median_deviation, 0)) AS robust_z
FROM scaled
WHERE abs(robust_z) > 3
