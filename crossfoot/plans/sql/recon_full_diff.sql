WITH s AS (
    SELECT DISTINCT ON (transaction_id) * FROM edl_transactions WHERE transaction_id IS NOT NULL
    ORDER BY load_date DESC NULLS LAST, incentive_amount DESC NULLS LAST, status DESC NULLS LAST,
             partner_id DESC NULLS LAST, program_code DESC NULLS LAST
), t AS (
    SELECT DISTINCT ON (transaction_id) * FROM reporting_transactions WHERE transaction_id IS NOT NULL
    ORDER BY report_date DESC NULLS LAST, incentive_amount DESC NULLS LAST, status DESC NULLS LAST,
             partner_id DESC NULLS LAST, program_code DESC NULLS LAST
)
SELECT transaction_id,
       if(t.transaction_id IS NULL, 'NOT_IN_TARGET', if(s.transaction_id IS NULL, 'PHANTOM_IN_TARGET', 'CHANGED'))
           AS diff_type,
       if(diff_type = 'CHANGED', concat_ws(',',
           if(s.partner_id IS DISTINCT FROM t.partner_id, 'partner_id', NULL),
           if(s.program_code IS DISTINCT FROM t.program_code, 'program_code', NULL),
           if(s.incentive_amount IS DISTINCT FROM t.incentive_amount, 'incentive_amount', NULL),
           if(s.status IS DISTINCT FROM t.status, 'status', NULL)), NULL) AS changed_columns,
       s.incentive_amount AS source_amount, t.incentive_amount AS target_amount, load_date, report_date
FROM s FULL JOIN t USING (transaction_id)
WHERE changed_columns IS DISTINCT FROM ''
