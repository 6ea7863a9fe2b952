WITH booked AS (
    SELECT transaction_id, date_trunc('month', min(transaction_date))::DATE AS month_start
    FROM incentive_transactions
    GROUP BY transaction_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY load_date DESC, incentive_amount DESC NULLS LAST, status DESC NULLS LAST,
                                          partner_id DESC NULLS LAST, program_code DESC NULLS LAST) AS place
    FROM edl_transactions JOIN booked USING (transaction_id)
    WHERE load_date IS NOT NULL AND month_start < DATE '2024-01-01'
),
closing AS (
    FROM ranked WHERE load_date <= last_day(month_start) QUALIFY place = min(place) OVER (PARTITION BY transaction_id)
),
ids AS (
    SELECT latest.month_start, latest.program_code, closing.place IS NOT NULL AS was_closed,
           coalesce(latest.incentive_amount, 0) AS amount, coalesce(closing.incentive_amount, 0) AS closing_amount,
           latest.status IS DISTINCT FROM closing.status AS status_differs
    FROM ranked latest LEFT JOIN closing USING (transaction_id)
    WHERE latest.place = 1
)
SELECT month_start, program_code, count(*) FILTER (was_closed) AS closed_count,
       sum(closing_amount)::DECIMAL(28, 2) AS closed_total, count(*) FILTER (NOT was_closed) AS late_count,
       sum(if(was_closed, 0, amount))::DECIMAL(28, 2) AS late_amount,
       (sum(if(was_closed, amount, 0)) - sum(closing_amount))::DECIMAL(28, 2) AS corrected_amount,
       count(*) FILTER (was_closed AND status_differs) AS status_changes, sum(amount)::DECIMAL(28, 2) AS current_total
FROM ids
GROUP BY month_start, program_code
