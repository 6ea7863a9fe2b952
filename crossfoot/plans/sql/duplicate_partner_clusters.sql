WITH RECURSIVE names AS (
    SELECT DISTINCT partner_id, country, regexp_replace(lower(partner_name), '[ ,.]', '', 'g') AS name FROM partners
), links AS (
    SELECT DISTINCT a.partner_id AS one, b.partner_id AS other
    FROM names a JOIN names b USING (country, name)
    WHERE a.partner_id <> b.partner_id AND name <> ''
), reached AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one
), drawn AS (
    SELECT partner_id AS other, sum(incentive_amount) AS total FROM incentive_transactions GROUP BY ALL
)
SELECT one AS partner_id, min(other) AS cluster_id, count(*) AS cluster_size,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS cluster_total
FROM reached LEFT JOIN drawn USING (other)
GROUP BY one
