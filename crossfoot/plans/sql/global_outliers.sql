SELECT transaction_id, partner_id, program_code, incentive_amount,
       round_even(100 * (incentive_amount - avg(incentive_amount) OVER ())
                  / nullif(stddev_samp(incentive_amount) OVER (), 0), 0) / 100 AS z_score,
       status
FROM incentive_transactions
QUALIFY abs(z_score) > 3
