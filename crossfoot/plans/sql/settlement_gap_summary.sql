WITH gaps AS (
    SELECT settlement_date::DATE - transaction_date::DATE - (settlement_date::TIME < transaction_date::TIME)::INT AS gap
    FROM incentive_transactions
)
SELECT count(*) AS total_records,
       count(*) FILTER (gap > 5) AS gap_breaches,
       round_even(1000 * gap_breaches / nullif(total_records, 0), 0) / 10 AS breach_pct,
       round_even(10 * sum(gap) / count(gap), 0) / 10 AS avg_gap_all,
       round_even(10 * sum(gap) FILTER (gap > 5) / gap_breaches, 0) / 10 AS avg_gap_breaches
FROM gaps
