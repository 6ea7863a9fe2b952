WITH RECURSIVE claims AS (
    SELECT DISTINCT transaction_id, partner_id, program_code, incentive_amount, transaction_date
    FROM incentive_transactions
), links AS (
    SELECT DISTINCT a.transaction_id AS one, b.transaction_id AS other
    FROM claims a JOIN claims b USING (partner_id, program_code, incentive_amount)
    WHERE a.transaction_id <> b.transaction_id
      AND abs(epoch_us(a.transaction_date) - epoch_us(b.transaction_date)) <= 86400000000
), reached AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one
)
SELECT one AS transaction_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY one
