WITH states AS (
    FROM edl_transactions
    WHERE transaction_id IS NOT NULL AND load_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, load_date
                               ORDER BY incentive_amount DESC NULLS LAST, status DESC NULLS LAST,
                                        partner_id DESC NULLS LAST, program_code DESC NULLS LAST) = 1
),
changes AS (
    FROM states
    WINDOW life AS (PARTITION BY transaction_id ORDER BY load_date)
    QUALIFY row_number() OVER life = 1
         OR partner_id IS DISTINCT FROM lag(partner_id) OVER life
         OR program_code IS DISTINCT FROM lag(program_code) OVER life
         OR incentive_amount IS DISTINCT FROM lag(incentive_amount) OVER life
         OR status IS DISTINCT FROM lag(status) OVER life
)
SELECT transaction_id, (row_number() OVER versions)::INT AS version_no, load_date AS valid_from,
       lead(load_date) OVER versions AS valid_to, partner_id, program_code, incentive_amount, status
FROM changes
WINDOW versions AS (PARTITION BY transaction_id ORDER BY load_date)
