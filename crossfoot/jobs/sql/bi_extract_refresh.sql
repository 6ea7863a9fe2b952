WITH facts AS (
    SELECT *,
           greatest(1, (SELECT count(*) FROM partners p WHERE p.partner_id = t.partner_id AND active_flag = 1))
           * greatest(1, (SELECT count(*) FROM programs g WHERE g.program_code = t.program_code)) AS copies
    FROM incentive_transactions t
    WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
)
SELECT year(transaction_date)::INT AS txn_year, month(transaction_date)::INT AS txn_month, program_code,
       sum(copies)::BIGINT AS extract_rows,
       if(program_code IS NULL, NULL, count(*)) AS monthly_txn_count,
       if(program_code IS NULL, NULL, sum(incentive_amount))::DECIMAL(28, 2) AS monthly_total_incentive,
       if(program_code IS NULL, NULL, count(DISTINCT partner_id)) AS monthly_active_partners
FROM facts
GROUP BY txn_year, txn_month, program_code
