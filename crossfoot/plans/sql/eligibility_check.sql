WITH pending AS (
    FROM incentive_transactions WHERE transaction_date >= TIMESTAMP '2023-10-30 18:00' AND status = 'PENDING'
)
SELECT transaction_id, partner_id, partner_name, eligibility_start_date, eligibility_end_date, transaction_date,
       if(eligibility_start_date::TIMESTAMP > transaction_date, 'BEFORE_ELIGIBILITY',
          if(eligibility_end_date::TIMESTAMP < transaction_date, 'AFTER_ELIGIBILITY', 'IN_SCOPE')) AS eligibility_status
FROM pending JOIN partners USING (partner_id)
