SELECT *, min(load_date) OVER (PARTITION BY transaction_id) AS first_load_date,
       count(*) OVER (PARTITION BY transaction_id) AS delivery_count
FROM edl_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_date DESC NULLS LAST, incentive_amount DESC NULLS LAST, status DESC NULLS LAST,
             partner_id DESC NULLS LAST, program_code DESC NULLS LAST) = 1
