"""Tests for the tag and access reports on a small warehouse, checked against hand-computed results.

The roles, users and queries are synthetic.
"""

from datetime import datetime

import pytest

from tallywharf.plans import (
    audit,
    change_capture,
    clearance_raises,
    masked_views,
    tagging,
)
from tallywharf.plans.tagging import CLASS_TAG, CLEARANCE_TAG, DATA_TAG, LEVEL_TAG
from tallywharf.session import override_settings
from tallywharf.sources.warehouse import SCHEMAS
from tests.support import to_multiset, physical_plan, sample_dir, write_parquet


def timestamp_at(hour: int) -> datetime:
    return datetime(2024, 3, 4, hour)


ASSIGNMENTS = [
    (0, "SET", "TABLE", "staff", None, CLASS_TAG, "secret"),
    (0, "SET", "TABLE", "menu", None, CLASS_TAG, "open"),
    (1, "UNSET", "TABLE", "menu", None, CLASS_TAG, None),
    (0, "SET", "SCHEMA", "notes", None, CLASS_TAG, "secret"),
    (0, "SET", "COLUMN", "staff", "pay", DATA_TAG, "LEVEL_2"),
    (1, "SET", "COLUMN", "staff", "pay", LEVEL_TAG, "LEVEL_2"),
    (0, "SET", "COLUMN", "staff", "mail", DATA_TAG, "LEVEL_1"),
    (0, "SET", "COLUMN", "staff", "mail", LEVEL_TAG, "LEVEL_1"),
    (9, "UNSET", "COLUMN", "staff", "mail", LEVEL_TAG, None),
    (2, "SET", "ROLE", "HR", None, CLEARANCE_TAG, "LEVEL_1"),
    (5, "SET", "ROLE", "HR", None, CLEARANCE_TAG, "LEVEL_2"),
    (2, "SET", "ROLE", "TEMP", None, CLEARANCE_TAG, "LEVEL_2"),
    (7, "UNSET", "ROLE", "TEMP", None, CLEARANCE_TAG, None),
]
# Query ID -> (role, user, hour, accessed columns by table).
QUERIES = {
    "q1": ("HR", "ann", 3, {"staff": ["pay", "mail", "mail"]}),
    "q2": ("HR", "bob", 5, {"staff": ["pay", "mail"], "menu": None}),
    "q3": ("HR", "bob", 6, {"staff": ["pay", None]}),
    "q4": ("TEMP", "cat", 7, {"staff": ["mail"], "notes": [], "menu": ["dish"]}),
}
STAFF = [
    (1, "Sales", "Clerk"),
    (1, "Sales", "Chief"),
    (2, "Sales", "Clerk"),
    (3, None, "Clerk"),
    (4, "Legal", "Clerk"),
]
UPDATES = [
    (1, "dept", "Legal"),
    (1, "job_title", "Chief"),
    (2, "dept", "Legal"),
    (2, "dept", "Sales"),
    (3, "dept", ""),
]

TABLES = {
    "tag_assignments": [
        (index, timestamp_at(hour), *rest)
        for index, (hour, *rest) in enumerate(ASSIGNMENTS)
    ],
    "query_history": [
        (query_id, None, role, user, None, timestamp_at(hour))
        for query_id, (role, user, hour, _) in QUERIES.items()
    ],
    "access_history": [
        (
            query_id,
            timestamp_at(hour + 1),
            [
                (table, f"{table}@{hour}", columns)
                for table, columns in columns_by_table.items()
            ],
            None,
        )
        for query_id, (_, _, hour, columns_by_table) in list(QUERIES.items()) * 2
    ],
    "auth_matrix": [
        ("HR", "LEVEL_1"),
        ("HR", "LEVEL_1"),
        ("hr", "LEVEL_2"),
        ("TEMP", "LEVEL_2"),
    ],
    "employees": [
        (employee_id, None, None, None, None, dept, job_title, None)
        for employee_id, dept, job_title in STAFF
    ],
    "employee_changes": [
        (index, timestamp_at(index), "UPDATE", *update, None)
        for index, update in enumerate(UPDATES)
    ],
}

EXPECTED_RESULTS = {
    audit.tagged_access_by_role: [
        ("HR", "secret", 3, 1, 2, timestamp_at(6)),
        ("TEMP", "secret", 1, 1, 1, timestamp_at(7)),
    ],
    audit.masked_column_reads: [
        ("HR", "staff", "pay", "LEVEL_2", 3, timestamp_at(6)),
        ("TEMP", "staff", "mail", "LEVEL_1", 1, timestamp_at(7)),
    ],
    audit.matrix_grant_usage: [
        ("HR", "LEVEL_1", 2, timestamp_at(5)),
        ("hr", "LEVEL_2", 0, None),
        ("TEMP", "LEVEL_2", 0, None),
    ],
    audit.untagged_tables_in_use: [
        ("menu", "menu@7", 2, True),
        ("notes", "notes@7", 1, False),
    ],
    tagging.masking_policy_conflicts: [
        ("staff", "pay", "LEVEL_2", "LEVEL_2", timestamp_at(1))
    ],
    tagging.lookup_role_clearance: [
        *((query_id, "HR", "LEVEL_2") for query_id in ("q1", "q2", "q3")),
        ("q4", "TEMP", None),
    ],
    masked_views.column_visibility_by_role: [
        ("HR", "matrix", 1, 1),
        ("HR", "clearance", 1, 0),
        ("TEMP", "matrix", 1, 1),
        ("TEMP", "clearance", 0, 1),
    ],
    change_capture.dept_transfer_counts: [("Sales", "Legal", 2, 1), (None, "", 1, 0)],
    clearance_raises.audit_clearance_raises: [
        (9, "HR", "LEVEL_1", timestamp_at(2), timestamp_at(5), 1, 1),
        (10, "HR", "LEVEL_2", timestamp_at(5), None, 2, 1),
        (11, "TEMP", "LEVEL_2", timestamp_at(2), timestamp_at(7), 0, 0),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    for name, rows in TABLES.items():
        write_parquet(warehouse_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(warehouse_dir)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, warehouse, job):
    assert to_multiset(job(spark, warehouse)) == to_multiset(EXPECTED_RESULTS[job])


@pytest.mark.parametrize(
    ("job", "hot_key"),
    [
        (tagging.lookup_role_clearance, "role_name"),
        (audit.audit_tagged_access, "object_id"),
    ],
)
def test_small_tag_join_does_not_shuffle_logs_on_hot_key(spark, job, hot_key):
    # The full tag log is well above this broadcast threshold, but the filtered tags are below it.
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        plan = physical_plan(job(spark, sample_dir("sf0.1")))
    assert [
        line
        for line in plan.splitlines()
        if "hashpartitioning" in line and hot_key in line
    ] == []
