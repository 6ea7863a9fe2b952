SELECT *,
       (settlement_date::DATE - transaction_date::DATE - (settlement_date::TIME < transaction_date::TIME)::INT)::INT
           AS days_to_settle
FROM incentive_transactions
