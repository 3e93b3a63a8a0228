"""DuckDB SQL equivalent of the clearance raise audit."""

from tallywharf.plans.audit_sql import READS_CTE

AUDIT_CLEARANCE_RAISES = rf"""
    WITH {READS_CTE},
    levels AS (
        SELECT *, try_cast(regexp_extract(trim(split_part(tag_value, '_', 2), ' '), '^\d{{1,38}}$') AS HUGEINT) AS given
        FROM tag_assignments),
    role_levels AS (
        SELECT *, if(op = 'SET', coalesce(given, 0), 0) AS level
        FROM levels WHERE domain = 'ROLE' AND tag_name = 'role_clearance_tag'),
    raises AS (
        SELECT assignment_id, object_id AS role_name, tag_value, assigned_at, level,
               lag(level, 1, 0) OVER history AS previous, lead(assigned_at) OVER history AS ended_at
        FROM role_levels WINDOW history AS (PARTITION BY object_id ORDER BY assigned_at, assignment_id)
        QUALIFY level > previous),
    protected_reads AS (
        SELECT query_id, role_name, start_time, object_id, column_name, coalesce(given, 999) AS needed
        FROM (SELECT query_id, object_id, unnest(column_names) AS column_name FROM listings)
        JOIN query_history USING (query_id) JOIN levels USING (object_id, column_name)
        WHERE domain = 'COLUMN' AND tag_name = 'sensitive_level_tag' AND assigned_at <= start_time
        QUALIFY op = 'SET' AND 1 = row_number() OVER (
            PARTITION BY query_id, object_id, column_name ORDER BY assigned_at DESC, assignment_id DESC))
    SELECT assignment_id, raises.role_name, tag_value, assigned_at, ended_at, count(DISTINCT query_id) AS query_count,
           count(DISTINCT (object_id, column_name)) FILTER (query_id IS NOT NULL) AS column_count
    FROM raises LEFT JOIN protected_reads r
        ON r.role_name = raises.role_name AND start_time >= assigned_at AND start_time < coalesce(ended_at, 'infinity')
        AND needed > previous AND needed <= level
    GROUP BY ALL
"""
