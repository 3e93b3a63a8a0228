"""DuckDB SQL equivalents of the audit queries."""

from tallywharf.plans.tagging_sql import TAGS_CTE

READS_CTE = f"""{TAGS_CTE},
    listings AS (
        SELECT query_id, logged_at, item.object_id, item.object_name, item.column_names
        FROM (SELECT query_id, logged_at, unnest(base_objects_accessed) AS item FROM access_history)
        WHERE item.object_id IS NOT NULL),
    reads AS (FROM (SELECT DISTINCT query_id, object_id FROM listings) JOIN query_history USING (query_id))
"""

AUDIT_TAGGED_ACCESS = f"""
    WITH {READS_CTE}
    SELECT tag_name, tag_value, query_id, object_name AS table_name, role_name
    FROM listings JOIN secrets USING (object_id) JOIN query_history USING (query_id)
    WHERE start_time > TIMESTAMP '2024-03-11 12:00:00'
"""

AUDIT_TAGS_AT_QUERY_TIME = f"""
    WITH {READS_CTE}
    SELECT query_id, r.object_id, tag_name, role_name, start_time,
           EXISTS (SELECT 1 FROM secrets s WHERE s.object_id = r.object_id AND s.tag_name = a.tag_name) AS still_secret
    FROM reads r JOIN tag_assignments a ON domain = 'TABLE' AND a.object_id = r.object_id AND assigned_at <= start_time
    QUALIFY row_number() OVER (
            PARTITION BY query_id, r.object_id, tag_name ORDER BY assigned_at DESC, assignment_id DESC) = 1
        AND op = 'SET' AND tag_value = 'Level Super Secret A+++++++'
"""

AUDIT_LOG_DELAY = """
    SELECT date_trunc('hour', start_time) AS start_hour, count(*) AS query_count, count(seconds) AS logged_count,
           count(*) FILTER (seconds > 3 * 3600) AS overdue_count,
           floor(min(seconds))::BIGINT AS min_delay_seconds, floor(max(seconds))::BIGINT AS max_delay_seconds
    FROM (SELECT start_time, (epoch_us(logged_at) - epoch_us(start_time)) / 1e6 AS seconds
          FROM query_history LEFT JOIN (SELECT DISTINCT query_id, logged_at FROM access_history) USING (query_id))
    GROUP BY 1
"""

FLATTEN_ACCESSED_OBJECTS = """
    SELECT query_id, object_index, generate_subscripts(item.column_names, 1) - 1 AS column_index,
           item.object_id, item.object_name, unnest(item.column_names) AS column_name
    FROM (SELECT query_id, unnest(base_objects_accessed) AS item,
                 generate_subscripts(base_objects_accessed, 1) - 1 AS object_index
          FROM (SELECT DISTINCT * FROM access_history))
"""

TAGGED_ACCESS_BY_ROLE = f"""
    WITH {READS_CTE}
    SELECT role_name, tag_value, count(DISTINCT query_id) AS query_count, count(DISTINCT object_id) AS table_count,
           count(DISTINCT user_name) AS user_count, max(start_time) AS last_read
    FROM reads JOIN classes USING (object_id) GROUP BY ALL
"""

MASKED_COLUMN_READS = f"""
    WITH {READS_CTE}
    SELECT role_name, object_id, column_name, tag_value, count(DISTINCT query_id) AS query_count,
           max(start_time) AS last_read
    FROM listings JOIN data_tags USING (object_id) JOIN query_history q USING (query_id)
    WHERE list_contains(column_names, column_name) AND role_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM auth_matrix m WHERE m.role_name = q.role_name AND allowed_tag_value = tag_value)
    GROUP BY ALL
"""

MATRIX_GRANT_USAGE = f"""
    WITH {READS_CTE},
    used AS (
        SELECT role_name, tag_value, query_id, start_time
        FROM listings JOIN data_tags USING (object_id) JOIN query_history USING (query_id)
        WHERE list_contains(column_names, column_name))
    SELECT role_name, tag_value, count(DISTINCT query_id) AS query_count, max(start_time) AS last_read
    FROM auth_matrix grants(role_name, tag_value) LEFT JOIN used USING (role_name, tag_value)
    WHERE role_name IS NOT NULL AND tag_value IS NOT NULL GROUP BY ALL
"""

UNTAGGED_TABLES_IN_USE = f"""
    WITH {READS_CTE}
    SELECT object_id,
           first(object_name ORDER BY logged_at DESC, object_name DESC) FILTER (object_name IS NOT NULL) AS table_name,
           count(DISTINCT query_id) AS query_count,
           object_id IN (SELECT object_id FROM tag_assignments
                         WHERE op = 'SET' AND domain = 'TABLE' AND tag_name = 'security_class') AS was_tagged
    FROM listings ANTI JOIN classes USING (object_id) GROUP BY object_id
"""

EXACT_DISTINCT_READERS = f"""
    WITH {READS_CTE}
    SELECT object_id, count(DISTINCT user_name) AS users, max(start_time) AS last_read FROM reads GROUP BY ALL
"""

TRACE_SECRET_COPIES = f"""
    WITH RECURSIVE {READS_CTE},
    links AS (
        SELECT DISTINCT object_id AS source, item.object_id AS target
        FROM listings JOIN (SELECT query_id, unnest(objects_modified) AS item FROM access_history) USING (query_id)
        WHERE item.object_id IS NOT NULL),
    reached(object_id, hops, source_id) USING KEY (object_id) AS (
        SELECT DISTINCT object_id, 0::BIGINT, object_id FROM secrets
        UNION ALL
        SELECT target, min(hops) + 1, min(source_id) FROM reached JOIN links ON source = object_id
        WHERE target NOT IN (SELECT object_id FROM recurring.reached) GROUP BY target)
    FROM reached
"""
