SELECT *, count(*) OVER (PARTITION BY transaction_id, partner_id, transaction_date) AS row_count
FROM incentive_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, partner_id, transaction_date
    ORDER BY settlement_date DESC NULLS LAST, incentive_amount DESC NULLS LAST, status DESC NULLS LAST,
             program_code DESC NULLS LAST) = 1
