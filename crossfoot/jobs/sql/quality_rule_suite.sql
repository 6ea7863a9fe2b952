FROM (
    SELECT 'edl_transactions', 'transaction_id', 'not_null', count(*), count(*) FILTER (fails)
    FROM (SELECT transaction_id IS NULL AS fails FROM edl_transactions)
    UNION ALL SELECT 'edl_transactions', 'incentive_amount', 'not_null', count(*), count(*) FILTER (fails)
    FROM (SELECT incentive_amount IS NULL AS fails FROM edl_transactions)
    UNION ALL SELECT 'reporting_transactions', 'transaction_id', 'not_null', count(*), count(*) FILTER (fails)
    FROM (SELECT transaction_id IS NULL AS fails FROM reporting_transactions)
    UNION ALL SELECT 'reporting_transactions', 'incentive_amount', 'not_null', count(*), count(*) FILTER (fails)
    FROM (SELECT incentive_amount IS NULL AS fails FROM reporting_transactions)
    UNION ALL SELECT 'support_cases', 'customer_id', 'not_null', count(*), count(*) FILTER (fails)
    FROM (SELECT customer_id IS NULL AS fails FROM support_cases)
    UNION ALL SELECT 'support_cases', 'assigned_team', 'not_null', count(*), count(*) FILTER (fails)
    FROM (SELECT assigned_team IS NULL AS fails FROM support_cases)
    UNION ALL SELECT 'partners', 'partner_id', 'unique', count(*), count(*) FILTER (fails)
    FROM (SELECT count(*) OVER (PARTITION BY partner_id) > 1 AS fails FROM partners)
    UNION ALL SELECT 'programs', 'program_code', 'unique', count(*), count(*) FILTER (fails)
    FROM (SELECT count(*) OVER (PARTITION BY program_code) > 1 AS fails FROM programs)
    UNION ALL SELECT 'support_cases', 'case_id', 'unique', count(*), count(*) FILTER (fails)
    FROM (SELECT count(*) OVER (PARTITION BY case_id) > 1 AS fails FROM support_cases)
    UNION ALL SELECT 'incentive_transactions', 'partner_id', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (partner_id IN (SELECT partner_id FROM partners)) IS NOT TRUE AS fails FROM incentive_transactions)
    UNION ALL SELECT 'incentive_transactions', 'program_code', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (program_code IN (SELECT program_code FROM programs)) IS NOT TRUE AS fails FROM incentive_transactions)
    UNION ALL SELECT 'edl_transactions', 'partner_id', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (partner_id IN (SELECT partner_id FROM partners)) IS NOT TRUE AS fails FROM edl_transactions)
    UNION ALL SELECT 'edl_transactions', 'program_code', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (program_code IN (SELECT program_code FROM programs)) IS NOT TRUE AS fails FROM edl_transactions)
    UNION ALL SELECT 'reporting_transactions', 'partner_id', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (partner_id IN (SELECT partner_id FROM partners)) IS NOT TRUE AS fails FROM reporting_transactions)
    UNION ALL SELECT 'reporting_transactions', 'program_code', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (program_code IN (SELECT program_code FROM programs)) IS NOT TRUE AS fails FROM reporting_transactions)
    UNION ALL SELECT 'downstream_cases', 'case_id', 'references', count(*), count(*) FILTER (fails)
    FROM (SELECT (case_id IN (SELECT case_id FROM support_cases)) IS NOT TRUE AS fails FROM downstream_cases)
    UNION ALL SELECT 'support_cases', 'priority', 'allowed', count(*), count(*) FILTER (fails)
    FROM (SELECT (priority IN ('P1', 'P2', 'P3')) IS NOT TRUE AS fails FROM support_cases)
    UNION ALL SELECT 'edl_load_log', 'status', 'allowed', count(*), count(*) FILTER (fails)
    FROM (SELECT (status IN ('SUCCESS', 'FAILED', 'PARTIAL', 'RUNNING')) IS NOT TRUE AS fails FROM edl_load_log)
) AS scorecard(table_name, column_name, rule_type, rows_checked, rows_failed)
