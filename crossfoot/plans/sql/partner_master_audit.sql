WITH records AS (
    SELECT partner_id, active_flag = 1 AS active, coalesce(eligibility_start_date, DATE '-infinity') AS first_day,
           coalesce(eligibility_end_date, DATE 'infinity') AS last_day
    FROM partners WHERE partner_id IS NOT NULL
), overlapping AS (
    SELECT partner_id FROM records a JOIN records b USING (partner_id)
    WHERE greatest(a.first_day, b.first_day) <= least(a.last_day, b.last_day)
      AND (a.first_day <> b.first_day OR a.last_day <> b.last_day)
)
SELECT partner_id,
       concat_ws(',',
           if(count(*) FILTER (active) > 1, 'MULTIPLE_ACTIVE', NULL),
           if(bool_or(first_day > last_day), 'REVERSED_PERIOD', NULL),
           if(partner_id IN (FROM overlapping), 'OVERLAP', NULL),
           if(bool_or(active AND last_day < DATE '2024-01-30'), 'STALE_FLAG', NULL)) AS faults,
       count(*) AS row_count,
       (SELECT count(*) FROM incentive_transactions t WHERE t.partner_id = records.partner_id) AS transaction_count
FROM records
GROUP BY partner_id
HAVING faults <> ''
