WITH cells AS (
    SELECT 'incentive_transactions' AS table_name, name, value
    FROM (UNPIVOT incentive_transactions ON partner_id, program_code, status)
    UNION ALL
    SELECT 'partners', name, value FROM (UNPIVOT partners ON partner_tier, region, country, partner_type)
    UNION ALL
    SELECT 'edl_load_log', name, value FROM (UNPIVOT edl_load_log ON source_system, status)
    UNION ALL
    SELECT 'support_cases', name, value FROM (UNPIVOT support_cases ON case_type, priority, assigned_team, status)
)
SELECT table_name, name AS column_name, value, count(*) AS record_count,
       first(value) OVER label AS usual_value, first(count(*)) OVER label AS usual_count
FROM cells
GROUP BY table_name, name, value
WINDOW label AS (PARTITION BY table_name, name, lower(trim(value, ' ')) ORDER BY count(*) DESC, value)
QUALIFY value <> usual_value
