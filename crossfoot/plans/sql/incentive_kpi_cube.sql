WITH attributes AS (
    SELECT partner_id, min(region) AS region, min(partner_tier) AS partner_tier
    FROM partners WHERE active_flag = 1 GROUP BY partner_id
), facts AS (
    SELECT *, year(transaction_date) || '-Q' || quarter(transaction_date) AS quarter
    FROM incentive_transactions LEFT JOIN attributes USING (partner_id)
    WHERE transaction_date >= TIMESTAMP '2022-01-30 18:00'
)
SELECT lpad(bin(15 - grouping(quarter, program_code, region, partner_tier)), 4, '0') AS grouped_by,
       quarter, program_code, region, partner_tier, count(*) AS transaction_count,
       sum(incentive_amount)::DECIMAL(28, 2) AS total_incentive, count(DISTINCT partner_id) AS active_partners,
       count(*) FILTER (status = 'ERROR') AS error_count,
       count(*) FILTER (settlement_date::DATE - transaction_date::DATE <= 3) AS on_time_count
FROM facts
GROUP BY CUBE (quarter, program_code, region, partner_tier)
HAVING count(*) > 0
