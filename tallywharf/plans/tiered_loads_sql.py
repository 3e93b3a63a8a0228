"""DuckDB SQL equivalents of the query history checks."""

LOADS_CTE = r"""
    loads AS (
        SELECT regexp_extract(query_text, '^copy into transactions from @landing files = \(''([^'']+)''\)$', 1)
                   AS filename,
               warehouse_name
        FROM query_history WHERE filename <> '')
"""

VERIFY_LOAD_WAREHOUSES = f"""
    WITH {LOADS_CTE},
    files AS (
        SELECT filename, strlen(content) AS size,
               CASE WHEN size > 10240 THEN 'MY_SMALL_WH'
                    WHEN size <= 10240 THEN 'MY_XSMALL_WH' END AS expected_warehouse
        FROM (SELECT filename FROM loads
              UNION SELECT file_path FROM stage_files WHERE starts_with(file_path, 'transactions/'))
        LEFT JOIN stage_files ON file_path = filename)
    SELECT files.*, count(l.filename) AS loads,
           count(l.filename) FILTER (size IS NOT NULL AND warehouse_name IS DISTINCT FROM expected_warehouse)
               AS wrong_loads
    FROM files LEFT JOIN loads l ON l.filename = files.filename GROUP BY ALL
"""

RECENT_QUERY_HISTORY = """
    SELECT row_number() OVER (ORDER BY start_time DESC, query_id) AS recency,
           query_id, query_text, warehouse_name, start_time, user_name
    FROM query_history QUALIFY recency <= 100
"""
