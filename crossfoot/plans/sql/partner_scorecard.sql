WITH cards AS (
    SELECT partner_id,
           (SELECT min(region) FROM partners p WHERE p.partner_id = t.partner_id AND active_flag = 1) AS region,
           count(*) AS transaction_count, count(DISTINCT program_code) AS program_count,
           count(*) FILTER (status = 'ERROR') AS error_count,
           coalesce(sum(incentive_amount), 0)::DECIMAL(28, 2) AS total_incentive,
           coalesce(sum(incentive_amount) FILTER (status = 'PENDING'), 0)::DECIMAL(28, 2) AS pending_amount,
           count(*) FILTER (settlement_date::DATE - transaction_date::DATE > 5) AS breach_count,
           avg(settlement_date::DATE - transaction_date::DATE) AS avg_gap_days
    FROM incentive_transactions t
    WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00' AND partner_id IS NOT NULL
    GROUP BY partner_id
)
SELECT *, rank() OVER (PARTITION BY region ORDER BY total_incentive DESC) AS region_rank FROM cards
