SELECT 'NULL_CHECK' AS check_type, 'transactions' AS table_name, count(*) AS total_records,
       nullif(total_records, 0) - count(partner_id) AS null_partner_id,
       nullif(total_records, 0) - count(transaction_date) AS null_txn_date,
       nullif(total_records, 0) - count(incentive_amount) AS null_amount,
       nullif(total_records, 0) - count(program_code) AS null_program_code,
       nullif(total_records, 0) - count(status) AS null_status
FROM incentive_transactions
WHERE transaction_date >= TIMESTAMP '2024-01-30 00:00'
