"""DuckDB SQL equivalents of the masking plans."""

from tallywharf.plans.tagging_sql import TAGS_CTE

_TEXT_COLUMNS = (
    "title",
    "first_name",
    "last_name",
    "email",
    "dept",
    "job_title",
    "country",
)

# Access predicates: each is true if role r may read a column with tag t.
_IN_MATRIX = "EXISTS (FROM auth_matrix m WHERE m.role_name = r.role_name AND m.allowed_tag_value = t.tag_value)"
_HAS_CLEARANCE = """coalesce(t.tag_value = 'LEVEL_1' AND r.clearance IN ('LEVEL_1', 'LEVEL_2')
                       OR t.tag_value = 'LEVEL_2' AND r.clearance = 'LEVEL_2', false)"""
_LEVEL = r"coalesce(try_cast(regexp_extract(split_part({}, '_', 2), '^ *(\d{{1,38}}) *$', 1) AS HUGEINT), {})".format
_HAS_REQUIRED_LEVEL = f"{_LEVEL('r.clearance', 0)} >= {_LEVEL('t.tag_value', 999)}"


def _denied_columns_sql(tags_cte: str, access_predicate: str) -> str:
    return f"""coalesce((SELECT list(column_name) FROM {tags_cte} t WHERE object_id = 'obj_1' AND NOT ({access_predicate})), [])"""


def _build_masked_staff_query(mask_all_sql: str, mask_non_null_sql: str) -> str:
    """Build the per-role employees query from SQL lists of columns to mask entirely or only where non-null."""
    columns = ", ".join(
        f"""if(list_contains(with_nulls, '{name}') OR list_contains(values_only, '{name}') AND {name} IS NOT NULL,
               '*********', {name}) AS {name}"""
        for name in _TEXT_COLUMNS
    )
    return f"""
        WITH {TAGS_CTE},
        roles AS (
            FROM (VALUES ('SYSADMIN'), ('FOO1'), ('FOO2'), ('AUDITOR')) named(role_name)
            LEFT JOIN clearances USING (role_name))
        SELECT role_name, employee_id, {columns}
        FROM (SELECT role_name, {mask_all_sql} AS with_nulls, {mask_non_null_sql} AS values_only FROM roles r), employees
    """


_NO_COLUMNS = "[]::VARCHAR[]"
_CONFLICTS = f"list_intersect({_denied_columns_sql('data_tags', 'false')}, {_denied_columns_sql('level_tags', 'false')})"

MASK_BY_MATRIX = _build_masked_staff_query(
    _denied_columns_sql("data_tags", _IN_MATRIX), _NO_COLUMNS
)

MASK_BY_CLEARANCE = _build_masked_staff_query(
    _NO_COLUMNS, _denied_columns_sql("level_tags", _HAS_CLEARANCE)
)

MASK_BY_PARSED_LEVEL = _build_masked_staff_query(
    _NO_COLUMNS, _denied_columns_sql("level_tags", _HAS_REQUIRED_LEVEL)
)

APPLY_TAG_POLICIES = _build_masked_staff_query(
    f"{_denied_columns_sql('data_tags', _IN_MATRIX)} || {_CONFLICTS}",
    _denied_columns_sql("level_tags", _HAS_CLEARANCE),
)

MASK_CHANGE_LOG = f"""
    WITH {TAGS_CTE}
    SELECT DISTINCT change_id, changed_at, employee_id, set_column,
           if(list_contains(hidden, set_column), '*********', new_value) AS new_value
    FROM employee_changes, (SELECT {_denied_columns_sql("data_tags", _IN_MATRIX)} AS hidden FROM (SELECT 'FOO1' AS role_name) r)
    WHERE op = 'UPDATE'
"""

COLUMN_VISIBILITY_BY_ROLE = f"""
    WITH {TAGS_CTE},
    roles AS (
        FROM (SELECT DISTINCT role_name FROM query_history WHERE role_name IS NOT NULL)
        LEFT JOIN clearances USING (role_name))
""" + " UNION ALL ".join(
    f"""SELECT role_name, '{policy}' AS policy, (SELECT count(*) FROM {tags_cte} t WHERE {access_predicate}) AS visible_columns,
               (SELECT count(*) FROM {tags_cte} t WHERE NOT {access_predicate}) AS masked_columns FROM roles r"""
    for policy, tags_cte, access_predicate in (
        ("matrix", "data_tags", _IN_MATRIX),
        ("clearance", "level_tags", _HAS_CLEARANCE),
    )
)
