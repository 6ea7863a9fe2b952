WITH attributes AS (
    SELECT partner_id, min(region) AS region, min(partner_tier) AS partner_tier, min(partner_type) AS partner_type
    FROM partners WHERE active_flag = 1 GROUP BY partner_id
), taken AS (
    SELECT program_code, (dayofweek(transaction_date) + 1)::INT AS weekday, region, partner_tier, partner_type,
           settlement_date::DATE - transaction_date::DATE > 5 AS late
    FROM incentive_transactions LEFT JOIN attributes USING (partner_id)
    WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00' AND settlement_date IS NOT NULL
), segments AS (
    SELECT program_code, weekday, region, partner_tier, partner_type,
           5 - bit_count(grouping(program_code, weekday, region, partner_tier, partner_type)) AS fixed,
           count(*) AS row_count, count(*) FILTER (late) AS breach_count,
           (SELECT count(*) FROM taken) AS all_rows, (SELECT count(*) FROM taken WHERE late) AS all_breaches
    FROM taken
    GROUP BY CUBE (program_code, weekday, region, partner_tier, partner_type)
)
SELECT program_code, weekday, region, partner_tier, partner_type, row_count, breach_count,
       (breach_count / row_count) / (all_breaches / all_rows) AS lift
FROM segments
WHERE fixed BETWEEN 1 AND 3
  AND list_count([program_code, weekday::VARCHAR, region, partner_tier, partner_type]) = fixed
  AND all_breaches > 0 AND 200 * row_count >= all_rows AND 2 * breach_count * all_rows >= 3 * row_count * all_breaches
