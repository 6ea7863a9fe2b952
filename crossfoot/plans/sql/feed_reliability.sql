WITH weeks AS (
    SELECT source_system, load_timestamp::DATE - dayofweek(load_timestamp)::INT AS week_start,
           count(*) AS attempt_count,
           count(DISTINCT load_id) AS load_count,
           count(*) FILTER (status = 'FAILED') AS failed_count,
           coalesce(sum(record_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_loaded,
           list_sort(list(date_sub('minute', date_trunc('minute', expected_load_time),
               date_trunc('minute', load_timestamp)))
                     FILTER (status = 'SUCCESS' AND expected_load_time IS NOT NULL)) AS delays
    FROM edl_load_log
    WHERE load_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[ceil(50 * len(delays) / 100)::BIGINT] AS median_delay,
       delays[ceil(95 * len(delays) / 100)::BIGINT] AS p95_delay,
       delays[-1] AS max_delay
FROM weeks
