"""Random staff tables and change logs, and a sequential reference implementation to check the jobs against."""

import random
from datetime import datetime, timedelta
from typing import NamedTuple

ROW_SCHEMA = "id bigint, dept string, job string, email string"
STATEMENT_SCHEMA = (
    "changed_at timestamp_ntz, change_id bigint, op string, id bigint, set_column string, new_value string, "
    "new_row struct<dept string, job string, email string>"
)
COLUMNS = ("id", "dept", "job", "email")


class Statement(NamedTuple):
    changed_at: datetime
    change_id: int
    op: str
    id: int | None
    set_column: str | None = None
    new_value: str | None = None
    new_row: tuple | None = None


def random_case(seed: int) -> tuple[list[tuple], list[Statement]]:
    """Generate rows with duplicate and null ids, and a shuffled log with a hot key, ties, duplicates and no-ops."""
    rng = random.Random(seed)
    ids = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, None]
    values = ["a", "b", "", None]
    rows = [(rng.choice(ids), *rng.choices(values, k=3)) for _ in range(12)]
    statements = [
        Statement(
            datetime(2024, 3, 7) + timedelta(hours=6 * rng.randrange(20)),
            change_id,
            rng.choices(["UPDATE", "INSERT", "DELETE", "MERGE"], [30, 6, 2, 1])[0],
            rng.choice(ids),
            rng.choice(["dept", "dept", "job", "job", "email", "id", "DEPT", None]),
            rng.choice(values),
            rng.choice([None, tuple(rng.choices(values, k=3))]),
        )
        for change_id in range(-10, 140)
    ]
    statements += rng.choices(statements, k=30)
    rng.shuffle(statements)
    return rows + rows[:2], statements


def replay_statements(
    rows: list[tuple], statements: list[Statement]
) -> list[tuple[datetime | None, dict]]:
    """Return (timestamp, snapshot) for the initial state and after each statement. Snapshots map row keys to rows."""
    history = [(None, dict(enumerate(rows)))]
    for statement in sorted(set(statements)):
        snapshot = dict(history[-1][1])
        matched_keys = [
            row_key
            for row_key, row in snapshot.items()
            if statement.id is not None and row[0] == statement.id
        ]
        if statement.op == "INSERT":
            snapshot[statement] = (
                statement.id,
                *(statement.new_row or (None, None, None)),
            )
        for row_key in matched_keys:
            if statement.op == "DELETE":
                del snapshot[row_key]
            elif statement.op == "UPDATE" and statement.set_column in COLUMNS[1:]:
                index = COLUMNS.index(statement.set_column)
                snapshot[row_key] = (
                    *snapshot[row_key][:index],
                    statement.new_value,
                    *snapshot[row_key][index + 1 :],
                )
        history.append((statement.changed_at, snapshot))
    return history


def state_at(history: list[tuple[datetime | None, dict]], as_of: datetime) -> dict:
    """Return the snapshot after all statements up to and including ``as_of``."""
    return [
        snapshot
        for changed_at, snapshot in history
        if changed_at is None or changed_at <= as_of
    ][-1]


def feed(before: dict, after: dict, width: int) -> list[tuple]:
    """Return the net changes between two snapshots, comparing only their first ``width`` columns."""
    changes = []
    for row_key in before.keys() | after.keys():
        old, new = (snapshot.get(row_key, ())[:width] for snapshot in (before, after))
        if old != new:
            changes += [
                (*row, action, bool(old and new))
                for row, action in ((old, "DELETE"), (new, "INSERT"))
                if row
            ]
    return changes


def daily_change_feed(
    history: list[tuple[datetime | None, dict]], width: int
) -> list[tuple]:
    """Return each day's net changes, prefixed with the date."""
    changes = []
    for day in {changed_at.date() for changed_at, _ in history[1:]}:
        end_of_day = datetime.combine(day, datetime.max.time())
        before, after = state_at(history, end_of_day - timedelta(days=1)), state_at(
            history, end_of_day
        )
        changes += [(day, *change) for change in feed(before, after, width)]
    return changes


def periods(history: list[tuple[datetime | None, dict]], width: int) -> list[tuple]:
    """Return every version of each row's first ``width`` columns with its validity period (SCD Type 2)."""
    closed_periods, open_periods = [], {}
    for changed_at, snapshot in history:
        for row_key, (values, valid_from) in list(open_periods.items()):
            if snapshot.get(row_key, ())[:width] != values:
                closed_periods.append((*values, valid_from, changed_at))
                del open_periods[row_key]
        for row_key, row in snapshot.items():
            open_periods.setdefault(row_key, (row[:width], changed_at))
    return closed_periods + [
        (*values, valid_from, None) for values, valid_from in open_periods.values()
    ]
