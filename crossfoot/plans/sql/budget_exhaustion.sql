WITH budgets AS (
    SELECT program_code, max(budget_amount) AS program_budget FROM programs WHERE program_code IS NOT NULL GROUP BY ALL
), bookings AS (
    SELECT program_code, transaction_date, incentive_amount,
           sum(incentive_amount) OVER (PARTITION BY program_code ORDER BY transaction_date) AS spent
    FROM incentive_transactions WHERE transaction_date IS NOT NULL AND incentive_amount IS NOT NULL
), judged AS (
    SELECT *, min(transaction_date) FILTER (spent > program_budget) OVER (PARTITION BY program_code) AS exhausted_at
    FROM budgets LEFT JOIN bookings USING (program_code)
)
SELECT program_code, program_budget, coalesce(sum(incentive_amount), 0)::DECIMAL(28, 2) AS total_incentive,
       (program_budget - total_incentive)::DECIMAL(28, 2) AS remaining_budget,
       exhausted_at, count(*) FILTER (transaction_date > exhausted_at) AS bookings_after
FROM judged
GROUP BY program_code, program_budget, exhausted_at
