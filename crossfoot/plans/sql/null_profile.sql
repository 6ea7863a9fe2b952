WITH transactions AS (
    SELECT COLUMNS(*) IS NULL
    FROM (SELECT *, settlement_date - transaction_date AS days_to_settle FROM incentive_transactions)
), cases AS (
    SELECT COLUMNS(*) IS NULL
    FROM (SELECT *, list_position(['P1', 'P2', 'P3'], priority) AS sla_threshold FROM support_cases)
), cells AS (
    SELECT 'transactions' AS domain, * FROM (UNPIVOT transactions ON COLUMNS(*) INTO NAME column_name VALUE missing)
    UNION ALL
    SELECT 'cases', * FROM (UNPIVOT cases ON COLUMNS(*) INTO NAME column_name VALUE missing)
)
SELECT domain, column_name, count(*) FILTER (missing) AS null_count,
       round_even(10000 * null_count / count(*), 0) / 100 AS null_pct
FROM cells
GROUP BY domain, column_name
HAVING null_count > 0
