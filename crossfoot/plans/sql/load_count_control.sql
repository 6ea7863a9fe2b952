WITH entries AS (
    SELECT DISTINCT * FROM edl_load_log
    WHERE source_system = 'INCENTIVES' AND status = 'SUCCESS' AND load_timestamp IS NOT NULL
), logged AS (
    SELECT load_timestamp::DATE AS load_date, count(*) AS loads, sum(record_count) AS claimed FROM entries GROUP BY ALL
), arrived AS (
    SELECT load_date, count(*) AS n FROM edl_transactions GROUP BY ALL
)
SELECT load_date, coalesce(loads, 0) AS load_count, coalesce(claimed, 0)::BIGINT AS logged_records,
       coalesce(n, 0) AS lake_records, logged_records - lake_records AS count_variance,
       if(count_variance = 0, 'MATCHED', 'VARIANCE') AS control_status
FROM logged FULL JOIN arrived USING (load_date)
WHERE load_date BETWEEN (SELECT min(load_date) FROM logged) AND (SELECT max(load_date) FROM logged)
