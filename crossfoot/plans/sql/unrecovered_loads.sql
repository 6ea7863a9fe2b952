WITH attempts AS (
    FROM edl_load_log WHERE load_id IS NOT NULL AND coalesce(load_timestamp <= TIMESTAMP '2024-01-30 18:00', true)
)
SELECT (SELECT source_system FROM attempts named WHERE named.load_id = attempts.load_id AND source_system IS NOT NULL
        GROUP BY source_system ORDER BY count(*) DESC, source_system LIMIT 1) AS source_system,
       load_id, count(*) AS attempt_count, max(load_timestamp) AS last_attempt_at,
       first(status ORDER BY load_timestamp DESC NULLS FIRST, status DESC NULLS LAST) AS last_status,
       min(expected_load_time) AS expected_load_time,
       date_sub('minute', date_trunc('minute', min(expected_load_time)), TIMESTAMP '2024-01-30 18:00')
           AS overdue_minutes
FROM attempts
GROUP BY load_id
HAVING count(*) FILTER (upper(trim(status, ' ')) = 'SUCCESS') = 0
