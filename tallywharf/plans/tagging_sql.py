"""DuckDB SQL equivalents of the tag reports."""

TAGS_CTE = """
    last_assignments AS (
        SELECT * FROM tag_assignments
        QUALIFY row_number() OVER (
            PARTITION BY domain, object_id, column_name, tag_name ORDER BY assigned_at DESC, assignment_id DESC) = 1),
    tags AS (SELECT * FROM last_assignments WHERE op = 'SET'),
    data_tags AS (SELECT * FROM tags WHERE domain = 'COLUMN' AND tag_name = 'sensitive_data_tag'),
    level_tags AS (SELECT * FROM tags WHERE domain = 'COLUMN' AND tag_name = 'sensitive_level_tag'),
    classes AS (SELECT * FROM tags WHERE domain = 'TABLE' AND tag_name = 'security_class'),
    secrets AS (SELECT * FROM tags WHERE domain = 'TABLE' AND tag_value = 'Level Super Secret A+++++++'),
    clearances AS (
        SELECT object_id AS role_name, tag_value AS clearance FROM tags
        WHERE domain = 'ROLE' AND tag_name = 'role_clearance_tag')
"""

CURRENT_TAG_REFERENCES = f"""
    WITH {TAGS_CTE} SELECT domain, object_id, column_name, tag_name, tag_value, assigned_at FROM tags
"""

TAG_VALUE_HISTORY = """
    SELECT assignment_id, domain, object_id, column_name, tag_name, tag_value, assigned_at AS valid_from,
           lead(assigned_at) OVER (
               PARTITION BY domain, object_id, column_name, tag_name ORDER BY assigned_at, assignment_id) AS valid_to
    FROM tag_assignments QUALIFY op = 'SET'
"""

INVALID_TAG_VALUES = f"""
    WITH {TAGS_CTE}
    SELECT assignment_id, domain, object_id, column_name, tag_name, tag_value,
           assignment_id IN (SELECT assignment_id FROM last_assignments) AS is_current
    FROM tag_assignments
    WHERE op = 'SET' AND CASE tag_name
        WHEN 'sensitive_level_tag' THEN coalesce(tag_value, '') NOT IN ('LEVEL_1', 'LEVEL_2')
        WHEN 'role_clearance_tag' THEN coalesce(tag_value, '') NOT IN ('LEVEL_0', 'LEVEL_1', 'LEVEL_2') END
"""

LOOKUP_ROLE_CLEARANCE = f"""
    WITH {TAGS_CTE} SELECT query_id, role_name, clearance FROM query_history LEFT JOIN clearances USING (role_name)
"""

MASKING_POLICY_CONFLICTS = f"""
    WITH {TAGS_CTE}
    SELECT object_id, column_name, d.tag_value AS data_tag_value, l.tag_value AS level_tag_value,
           greatest(d.assigned_at, l.assigned_at) AS last_assigned_at
    FROM data_tags d JOIN level_tags l USING (object_id, column_name)
"""
