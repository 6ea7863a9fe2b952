SELECT load_id, source_system, load_timestamp, record_count, status AS load_status,
       (epoch(date_trunc('minute', load_timestamp) - date_trunc('minute', expected_load_time)) / 60)::BIGINT
           AS load_delay_minutes
FROM edl_load_log
WHERE source_system IN ('INCENTIVES', 'SETTLEMENTS') AND load_timestamp >= TIMESTAMP '2024-01-23 18:00'
