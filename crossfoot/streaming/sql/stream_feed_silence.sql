WITH deliveries AS (
    SELECT DISTINCT source_system, load_timestamp AS silent_from
    FROM edl_load_log
    WHERE status = 'SUCCESS' AND source_system IS NOT NULL AND load_timestamp <= TIMESTAMP '2024-01-30 18:00'
)
SELECT *, lead(silent_from) OVER (PARTITION BY source_system ORDER BY silent_from) AS silent_until,
       (epoch_us(coalesce(silent_until, TIMESTAMP '2024-01-30 18:00')) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM deliveries
QUALIFY silent_hours > 36
