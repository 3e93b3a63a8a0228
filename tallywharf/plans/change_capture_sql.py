"""DuckDB SQL for employee snapshots, change feeds and history. Each row is joined to every statement on its id."""

_ALL_COLUMNS = (
    "title",
    "first_name",
    "last_name",
    "email",
    "dept",
    "job_title",
    "country",
)
_TRACKED_COLUMNS = ("dept", "job_title")

# A log position ("point" in the SQL) is the number of statements applied so far.
_END_STEP = "(SELECT count(*) FROM statements)"
_MIDDLE_STEP = (
    "(SELECT count(*) FROM statements WHERE changed_at <= TIMESTAMP '2024-03-04')"
)

_ROWS_CTE = f"""
    statements AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY changed_at, change_id) AS step, *
        FROM (SELECT DISTINCT * FROM employee_changes)),
    staff AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, *
        FROM (SELECT 0 AS born, * FROM employees
              UNION ALL
              SELECT step, employee_id, {", ".join(f"new_row.{name}" for name in _ALL_COLUMNS)}
              FROM statements WHERE op = 'INSERT'))
"""


def _build_states_cte(row_positions_sql: str) -> str:
    """Build the ``states`` CTE: the row's values at each (row_id, point) in ``row_positions_sql`` where it exists."""
    value_exprs = ", ".join(
        f"list_prepend(any_value(r.{name}), list(s.new_value ORDER BY s.step) "
        f"FILTER (s.op = 'UPDATE' AND s.set_column = '{name}'))[-1] AS {name}"
        for name in _ALL_COLUMNS
    )
    return f"""
        states AS (
            SELECT point, row_id, r.employee_id, {value_exprs}
            FROM (SELECT DISTINCT row_id, point FROM ({row_positions_sql})) JOIN staff r USING (row_id)
            LEFT JOIN statements s ON s.employee_id = r.employee_id AND s.step > r.born AND s.step <= point
            WHERE r.born <= point
            GROUP BY point, row_id, r.employee_id HAVING count(*) FILTER (s.op = 'DELETE') = 0)
    """


def _build_comparison_cte(spans_sql: str) -> str:
    """Build the ``compared`` CTE: each row's before (``was``) and after (``now``) images per (span, since, until)."""
    return f"""{_ROWS_CTE},
        spans(span, since, until) AS ({spans_sql}),
        {_build_states_cte("SELECT row_id, unnest([since, until]) AS point FROM staff, spans")},
        compared AS (
            SELECT span, was, now
            FROM (SELECT span, row_id, states AS was FROM spans JOIN states ON point = since)
            FULL JOIN (SELECT span, row_id, states AS now FROM spans JOIN states ON point = until) USING (span, row_id))
    """


def _build_change_predicate(columns: tuple[str, ...]) -> str:
    return " OR ".join(
        f"was.{name} IS DISTINCT FROM now.{name}" for name in ("row_id", *columns)
    )


def _build_change_feed_query(
    spans_sql: str, columns: tuple[str, ...], select_prefix: str = ""
) -> str:
    union_branches = (
        f"""SELECT {select_prefix} {", ".join(f"{image}.{name} AS {name}" for name in ("employee_id", *columns))},
                   '{action}' AS action, was.row_id IS NOT NULL AND now.row_id IS NOT NULL AS is_update
            FROM compared WHERE {image}.row_id IS NOT NULL AND ({_build_change_predicate(columns)})"""
        for image, action in (("was", "DELETE"), ("now", "INSERT"))
    )
    return (
        f"WITH {_build_comparison_cte(spans_sql)} {' UNION ALL '.join(union_branches)}"
    )


APPLY_EMPLOYEE_CHANGES = f"""
    WITH {_ROWS_CTE}, {_build_states_cte(f"SELECT row_id, {_END_STEP} AS point FROM staff")} SELECT * EXCLUDE (point, row_id) FROM states
"""

FULL_ROW_CHANGE_FEED = _build_change_feed_query(
    f"SELECT 1, 0, {_END_STEP}", _ALL_COLUMNS
)

TRACK_EMPLOYEE_COLUMN_CHANGES = _build_change_feed_query(
    f"SELECT 1, 0, {_END_STEP}", _TRACKED_COLUMNS
)

PENDING_CHANGES_SINCE_BOOKMARK = _build_change_feed_query(
    f"SELECT 1, {_MIDDLE_STEP}, {_END_STEP}", _TRACKED_COLUMNS
)

CONSUME_CHANGES_DAILY = _build_change_feed_query(
    "SELECT changed_at::DATE, min(step) - 1, max(step) FROM statements GROUP BY 1",
    _TRACKED_COLUMNS,
    "span AS batch_date,",
)

_BOOKMARKS = f"""
    SELECT unnest(['start', 'middle', 'before_last', 'end']),
           unnest([0, {_MIDDLE_STEP}, greatest({_END_STEP} - 1, 0), {_END_STEP}]), {_END_STEP}
"""

HAS_PENDING_CHANGES = f"WITH {_build_comparison_cte(_BOOKMARKS)} " + " UNION ALL ".join(
    f"""SELECT span AS bookmark, '{name}' AS watched_column,
               span IN (SELECT span FROM compared WHERE {_build_change_predicate((name,))}) AS has_data FROM spans"""
    for name in _ALL_COLUMNS
)

DEPT_TRANSFER_COUNTS = f"""
    WITH {_build_comparison_cte(f"SELECT 1, 0, {_END_STEP}")}
    SELECT was.dept AS from_dept, now.dept AS to_dept, count(*) AS transfers,
           count(*) FILTER (was.job_title IS DISTINCT FROM now.job_title) AS job_title_changes
    FROM compared WHERE was.row_id = now.row_id AND was.dept IS DISTINCT FROM now.dept GROUP BY ALL
"""

_ROW_CHANGE_POINTS = """
    SELECT row_id, born AS point FROM staff UNION ALL SELECT row_id, step FROM staff JOIN statements USING (employee_id)
"""

EMPLOYEE_JOB_HISTORY = f"""
    WITH {_ROWS_CTE}, {_build_states_cte(_ROW_CHANGE_POINTS)},
    periods AS (
        SELECT states.*, changed_at AS valid_from FROM states LEFT JOIN statements ON step = point
        QUALIFY [dept, job_title] IS DISTINCT FROM lag([dept, job_title]) OVER (PARTITION BY row_id ORDER BY point))
    SELECT employee_id, dept, job_title, valid_from,
           coalesce(lead(valid_from) OVER (PARTITION BY row_id ORDER BY point),
                    (SELECT min(changed_at) FROM statements s
                     WHERE op = 'DELETE' AND s.employee_id = periods.employee_id AND step > point)) AS valid_to
    FROM periods
"""

LATE_CHANGE_STATEMENTS = """
    WITH arrived AS (
        SELECT change_id, changed_at, op, employee_id, set_column, min(arrived_at) AS arrived_at
        FROM employee_changes JOIN change_deliveries USING (change_id) GROUP BY ALL),
    met AS (
        SELECT *, (SELECT max(changed_at) FROM arrived earlier WHERE earlier.arrived_at::DATE < own.arrived_at::DATE)
            AS bookmark
        FROM arrived own)
    SELECT *, (epoch_us(bookmark) - epoch_us(changed_at)) // 1000000 AS behind_seconds
    FROM met WHERE changed_at <= bookmark
"""
