SELECT date_trunc('hour', transaction_date) AS hour_start, count(*) AS total_records,
       count(*) - count(partner_id) AS null_partner_id, count(*) - count(incentive_amount) AS null_amount,
       count(*) - count(program_code) AS null_program_code, count(*) - count(status) AS null_status,
       count(*) FILTER (status = 'ERROR') AS error_count, sum(incentive_amount)::DECIMAL(28, 2) AS total_incentive
FROM incentive_transactions
GROUP BY ALL
