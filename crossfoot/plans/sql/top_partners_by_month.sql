WITH earnings AS (
    SELECT program_code, date_trunc('month', transaction_date)::DATE AS month_start, partner_id,
           sum(incentive_amount)::DECIMAL(28, 2) AS total_incentive
    FROM incentive_transactions
    WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
      AND program_code IS NOT NULL AND partner_id IS NOT NULL AND incentive_amount IS NOT NULL
    GROUP BY ALL
)
SELECT program_code, month_start,
       (row_number() OVER (PARTITION BY program_code, month_start ORDER BY total_incentive DESC, partner_id))::INT
           AS partner_rank,
       partner_id, total_incentive,
       100 * total_incentive / nullif(sum(total_incentive) OVER (PARTITION BY program_code, month_start), 0)
           AS share_pct,
       (SELECT total_incentive FROM earnings before
        WHERE before.program_code = e.program_code AND before.partner_id = e.partner_id
          AND before.month_start = e.month_start - INTERVAL 1 MONTH) AS prev_month_total
FROM earnings e
QUALIFY partner_rank <= 10
