WITH profiles AS (
    SELECT 'incentive_transactions' AS table_name, * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM incentive_transactions) ON COLUMNS(*))
    UNION ALL SELECT 'edl_transactions', * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM edl_transactions) ON COLUMNS(*))
    UNION ALL SELECT 'reporting_transactions', * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM reporting_transactions) ON COLUMNS(*))
    UNION ALL SELECT 'partners', * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM partners) ON COLUMNS(*))
    UNION ALL SELECT 'programs', * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM programs) ON COLUMNS(*))
    UNION ALL SELECT 'edl_load_log', * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM edl_load_log) ON COLUMNS(*))
    UNION ALL SELECT 'support_cases', * FROM (UNPIVOT (
        SELECT {n: count(*), kind: typeof(any_value(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
        FROM support_cases) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value.n AS row_count,
       row_count - coalesce(list_count(value.cells), 0) AS null_count,
       coalesce(list_unique(value.cells), 0)::BIGINT AS distinct_count,
       coalesce(list_max(map_values(list_histogram(value.cells))), 0)::BIGINT AS top_value_count,
       if(value.kind = 'VARCHAR', coalesce(len([c FOR c IN value.cells IF replace(c, ' ', '') = '']), 0), NULL)
           AS blank_count,
       if(value.kind = 'VARCHAR', list_max([length(c) FOR c IN value.cells]), NULL)::INT AS max_length,
       distinct_count = row_count AS is_key
FROM profiles
