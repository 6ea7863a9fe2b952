WITH scored AS (
    SELECT incentive_amount AS amount, (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS z,
           settlement_date::DATE - transaction_date::DATE - (settlement_date::TIME < transaction_date::TIME)::INT AS gap
    FROM incentive_transactions
), judged AS (
    SELECT resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority] AS breached FROM support_cases
), headlines AS (
    SELECT 'transactions' AS domain, MAP {
        'record_count': count(*)::DOUBLE,
        'mean_amount': round_even(100 * sum(amount) / count(amount), 0) / 100,
        'std_amount': round_even(100 * stddev_samp(amount), 0) / 100,
        'anomaly_count': count(*) FILTER (abs(round_even(100 * z, 0)) > 300),
        'breach_count': count(*) FILTER (gap > 5),
        'breach_pct': round_even(1000 * count(*) FILTER (gap > 5) / nullif(count(*), 0), 0) / 10,
        'avg_gap_all': round_even(10 * sum(gap) / count(gap), 0) / 10,
        'avg_gap_breaches': round_even(10 * sum(gap) FILTER (gap > 5) / count(*) FILTER (gap > 5), 0) / 10
    } AS figures
    FROM scored
    UNION ALL
    SELECT 'cases', MAP {
        'record_count': count(*)::DOUBLE,
        'breach_count': count(*) FILTER (breached),
        'breach_pct': round_even(1000 * count(*) FILTER (breached) / nullif(count(*), 0), 0) / 10
    }
    FROM judged
)
SELECT domain, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value,
       TIMESTAMP '2024-01-30 18:00' AS run_at
FROM headlines
