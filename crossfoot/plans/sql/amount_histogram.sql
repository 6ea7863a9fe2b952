WITH amounts AS (
    SELECT (incentive_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM incentive_transactions WHERE incentive_amount IS NOT NULL
), extent AS (
    SELECT if(min(cents) = max(cents), 50, 0) AS margin, min(cents) - margin AS low, max(cents) + margin - low AS span,
           avg(cents) / 100 AS mean_value
    FROM amounts HAVING count(*) > 0
), bins AS (
    SELECT *, 40 * low + bin_index * span AS edge FROM (SELECT *, unnest(range(40))::INT AS bin_index FROM extent)
)
SELECT bin_index, edge / 4000 AS bin_start, (edge + span) / 4000 AS bin_end,
       (SELECT count(*) FROM amounts WHERE 40 * cents >= edge AND (40 * cents < edge + span OR bin_index = 39))
           AS frequency,
       mean_value
FROM bins
